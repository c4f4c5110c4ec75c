"""Normalisers for pages landed from paged web services (one JSON payload per page).

Landed pages arrive with repeats: a page can be fetched twice, identically or later with the
same payload. Every normaliser first keeps the latest copy of each (seed, page_no) — a
partial aggregation, so repeats collapse before the shuffle — and sets aside payloads that
are not valid JSON. The reshaping itself is ``from_json`` with a declared schema plus
``explode``/``inline``: all of it runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, MapType, StringType, StructField,
                               StructType)

from skerry.functions.json import is_json

TEXT_MAP = MapType(StringType(), StringType())


def latest_pages(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per (seed, page_no): the copy with the latest ``fetched_at``.

    Ties on time are broken by the payload text, so the choice is deterministic.
    """
    if kind is not None:
        pages = pages.where(F.col("source_kind") == kind)
    latest = pages.groupBy("seed", "page_no").agg(
        F.max(F.struct("fetched_at", "payload", "source_kind")).alias("__s"))
    return latest.select("seed", "page_no", "__s.source_kind", "__s.payload", "__s.fetched_at")


def is_valid_json(payload: Column) -> Column:
    """True when the whole text is one JSON value."""
    return is_json(payload)


def split_valid(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages with valid JSON, pages to quarantine)."""
    flagged = pages.withColumn("__valid", F.coalesce(is_valid_json(F.col("payload")), F.lit(False)))
    return (flagged.where("__valid").drop("__valid"),
            flagged.where(~F.col("__valid")).drop("__valid"))


def usable_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Latest copy of each page of ``kind`` whose payload is valid JSON."""
    return split_valid(latest_pages(pages, kind))[0]


def unwrap_records(pages: DataFrame, fields: StructType, retrieve_id: bool = False,
                   json_fields: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``records[]``: ``record_id`` then the declared ``fields``.

    ``json_fields`` are kept as JSON text. With ``retrieve_id`` a field called ``id`` is
    replaced by the record id. Missing keys are null.
    """
    field_types = [StructField(f.name, StringType() if f.name in json_fields else f.dataType)
                   for f in fields.fields]
    schema = StructType([StructField("records", ArrayType(StructType([
        StructField("id", StringType()), StructField("fields", StructType(field_types))])))])
    parsed = pages.select("seed", "page_no", F.from_json("payload", schema).alias("__p"))
    rows = parsed.select("seed", "page_no", F.explode("__p.records").alias("__r"))
    cols = [F.col(f"__r.fields.`{f.name}`").alias(f.name) for f in fields.fields
            if not (retrieve_id and f.name == "id")]
    return rows.select("seed", "page_no", F.col("__r.id").alias("record_id"), *cols)


def flatten_tickets(pages: DataFrame, scalars: StructType, custom_keys: Sequence[str],
                    nested: Sequence[str], root: str | None = None) -> DataFrame:
    """One row per ticket of an array payload (or of ``root`` within each element).

    ``custom_field.k`` becomes ``custom_field_k`` for each k in ``custom_keys``; ``nested``
    values become JSON text; ``scalars`` keep their declared types. ``query_date`` is the
    page's fetch time.
    """
    fields = list(scalars.fields)
    fields.append(StructField("custom_field", TEXT_MAP))
    fields += [StructField(n, StringType()) for n in nested]
    element = StructType(fields)
    if root:
        element = StructType([StructField(root, element)])
    parsed = pages.select("seed", "fetched_at",
                          F.explode(F.from_json("payload", ArrayType(element))).alias("__t"))
    base = "__t." + root if root else "__t"
    cols = [F.col(f"{base}.`{f.name}`").alias(f.name) for f in scalars.fields]
    cols += [F.col(f"{base}.custom_field")[k].alias(f"custom_field_{k}") for k in custom_keys]
    cols += [F.col(f"{base}.`{n}`").alias(n) for n in nested]
    return parsed.select("seed", *cols, F.col("fetched_at").alias("query_date"))


def flatten_objects(pages: DataFrame, list_key: str, keys: Sequence[str],
                    format: str = "readable") -> DataFrame:
    """One row per element of ``list_key``: a column per key, strings kept and every other
    value as JSON text (``format='readable'``), or the element as one ``json`` column."""
    if format == "json":
        parsed = pages.select("seed", F.explode(F.from_json(
            "payload", StructType([StructField(list_key, ArrayType(StringType()))]))[list_key]).alias("json"))
        return parsed
    schema = StructType([StructField(list_key, ArrayType(TEXT_MAP))])
    rows = pages.select("seed", F.explode(F.from_json("payload", schema)[list_key]).alias("__o"))
    return rows.select("seed", *[
        F.when(F.map_contains_key("__o", k), F.coalesce(F.col("__o")[k], F.lit("null"))).alias(k)
        for k in keys])


def explode_states(pages: DataFrame) -> DataFrame:
    """One row per workflow state; state fields override the parent's, parent id kept."""
    state = StructType([StructField("id", LongType()), StructField("name", StringType()),
                        StructField("type", StringType()), StructField("team_id", LongType())])
    workflow = StructType([StructField("id", LongType()), StructField("name", StringType()),
                           StructField("team_id", LongType()),
                           StructField("states", ArrayType(state))])
    flows = pages.select(F.explode(F.from_json("payload", ArrayType(workflow))).alias("__w"))
    states = flows.select("__w", F.explode("__w.states").alias("__s"))
    return states.select(
        F.col("__w.id").alias("workflow_id"), F.col("__s.id").alias("id"),
        F.coalesce("__s.name", "__w.name").alias("name"), F.col("__s.type").alias("type"),
        F.coalesce("__s.team_id", "__w.team_id").alias("team_id"))


def pageview_series(pages: DataFrame, start=None, end=None, page_list: DataFrame | None = None) -> DataFrame:
    """``(project, page, date, views)`` with views summed per project, page and day.

    The day is the first 8 digits of the item timestamp (yyyyMMdd). ``start`` is inclusive,
    ``end`` exclusive. ``page_list`` (project, page) keeps only the listed pages.
    """
    item = StructType([StructField("project", StringType()), StructField("article", StringType()),
                       StructField("timestamp", StringType()), StructField("views", LongType())])
    schema = StructType([StructField("items", ArrayType(item))])
    items = pages.select(F.inline(F.from_json("payload", schema)["items"]))
    series = items.select(
        "project", F.col("article").alias("page"),
        F.try_to_timestamp(F.substring("timestamp", 1, 8), F.lit("yyyyMMdd")).cast("date").alias("date"),
        "views")
    if start is not None:
        series = series.where(F.col("date") >= F.lit(start))
    if end is not None:
        series = series.where(F.col("date") < F.lit(end))
    if page_list is not None:
        series = series.join(page_list, ["project", "page"], "left_semi")
    return series.groupBy("project", "page", "date").agg(F.sum("views").cast("long").alias("views"))


def top_per_day(series: DataFrame, k: int = 1000) -> DataFrame:
    """Pages ranked per (project, date) by views descending, ties by page; ranks 1..k.

    The rank filter lets Spark keep at most ``k`` rows per group in each task before the
    window's shuffle.
    """
    w = Window.partitionBy("project", "date").orderBy(F.col("views").desc(), F.col("page").asc())
    return (series.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("project", "page", "date", "views", F.col("rank").cast("int").alias("rank")))


def weather_days(pages: DataFrame) -> DataFrame:
    """One row per page: the first daily summary, its day, the hourly data and the payload."""
    first_day = F.get_json_object("payload", "$.daily.data[0]")
    seconds = F.get_json_object("payload", "$.daily.data[0].time").try_cast("long")
    day = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return pages.select(
        "seed", "page_no", day.alias("day"),
        F.to_date(day).alias("day_date"), first_day.alias("daily_summary"),
        F.get_json_object("payload", "$.hourly.data").alias("hourly"),
        F.col("payload").alias("raw"))


TITLE_FIELDS = ["Response", "Title", "Year", "Votes", "Runtime", "Genre", "Metascore", "Website"]


def clean_title_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(found titles cleaned, not-found lookups).

    'N/A' becomes null in Votes, Runtime, Metascore and Website; vote counts lose their
    thousands commas, runtimes their ' min'; the genre list becomes an array.
    """
    schema = StructType([StructField(f, StringType()) for f in TITLE_FIELDS])
    parsed = pages.withColumn("__t", F.from_json("payload", schema))
    found = F.coalesce(F.col("__t.Response") == "True", F.lit(False))

    def na(c: str) -> Column:
        return F.nullif(F.col(f"__t.{c}"), F.lit("N/A"))

    titles = parsed.where(found).select(
        "seed", "page_no", F.col("__t.Title").alias("title"), F.col("__t.Year").alias("year"),
        F.regexp_replace(na("Votes"), ",", "").try_cast("long").alias("votes"),
        F.regexp_replace(na("Runtime"), " min$", "").try_cast("int").alias("runtime_min"),
        na("Metascore").alias("metascore"), na("Website").alias("website"),
        F.split(F.col("__t.Genre"), ", ").alias("genres"))
    missing = parsed.where(~found).select("seed", "page_no", "payload", "fetched_at")
    return titles, missing


def flatten_singletons(rows: DataFrame, list_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Expand each JSON-list column whose longest list in the whole table has one element into
    ``col_0`` ('' when missing); other list columns stay JSON text.

    The longest list length is one small aggregation over the table (an eager step: the
    output schema depends on the data).
    """
    sizes = rows.agg(*[F.max(F.json_array_length(F.col(c))).alias(c) for c in list_cols]).first()
    cols = [F.col(c) for c in keep]
    for c in list_cols:
        longest = sizes[c]
        if longest is not None and longest <= 1:
            first = F.get_json_object(F.col(c), "$[0]")
            cols.append(F.coalesce(first, F.lit("")).alias(f"{c}_0"))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


TICKET_SCALARS = StructType([StructField("display_id", LongType()),
                             StructField("subject", StringType()),
                             StructField("status", LongType())])
RECORD_FIELDS = StructType([StructField("Name", StringType()), StructField("Amount", DoubleType()),
                            StructField("Tags", StringType())])
