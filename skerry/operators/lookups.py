"""Enrichment through a remote service, with a cache of earlier answers.

The service is reached through a caller-supplied ``fetch`` callable that runs inside Spark
tasks (Arrow batches through ``mapInPandas``), so calls are spread over the cluster. Only keys
missing from the cache are fetched, each distinct key once. The answers are written as a table
before they are used: recomputing a later stage re-reads them instead of calling the service
again.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from skerry.session import ship_library, write_table

ANSWER_FIELDS = [StructField("data", StringType()), StructField("error", StringType()),
                 StructField("fetched_at", TimestampType())]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _call_each(batches: Iterator[pd.DataFrame], call: Callable[[dict], str]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        data, errors, times = [], [], []
        for rec in pdf.to_dict("records"):
            try:
                data.append(call(rec))
                errors.append(None)
            except Exception as exc:  # a failed call is recorded, not fatal
                data.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
            times.append(_now())
        yield pdf.assign(data=data, error=errors, fetched_at=pd.to_datetime(times))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")


def _latest(cache: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One cache row per key: the latest answer."""
    return cache.groupBy(*keys).agg(F.max_by("data", "fetched_at").alias("data"),
                                    F.max("fetched_at").alias("fetched_at"))


def lookup_enrich(df: DataFrame, keys: Sequence[str], fetch: Callable[[dict], str],
                  cache: DataFrame | None = None,
                  name: str = "lookup") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Attach the service's answer for each row's ``keys``.

    ``fetch`` gets a dict of key values and returns the answer as text (JSON); an exception is
    a failed call. ``cache`` holds earlier answers ``(*keys, data, fetched_at)``.

    Returns ``(enriched, new_cache_rows, calls)``: every input row with ``params`` (the keys as
    JSON), ``data``, ``error`` and ``fetched_at``; the successful answers of this run, to append
    to the cache; and the log of this run's calls. Rows with a blank key pass through without a
    call; failures are logged and attached but not cached.
    """
    ship_library(df.sparkSession)
    keys = list(keys)
    blank = functools.reduce(lambda a, b: a | b, [_blank(k) for k in keys])
    wanted = df.where(~blank).select(*keys).distinct()
    if cache is not None:
        cache = _latest(cache.select(*keys, "data", "fetched_at"), keys)
        wanted = wanted.join(cache.select(*keys), keys, "left_anti")
    schema = StructType(wanted.schema.fields + ANSWER_FIELDS)
    calls = write_table(
        wanted.mapInPandas(lambda it: _call_each(it, fetch), schema), f"{name}_calls")
    new_cache = calls.where(F.col("error").isNull()).select(*keys, "data", "fetched_at")
    known = calls
    if cache is not None:
        known = known.unionByName(cache.withColumn("error", F.lit(None).cast("string")))
    enriched = df.join(known, keys, "left").withColumn(
        "params", F.when(~blank, F.to_json(F.struct(*keys))))
    return enriched, new_cache, calls


def backfill_daily(entities: DataFrame, entity_cols: Sequence[str], start: dt.date,
                   end: dt.date, fetch: Callable[[dict], str], cache: DataFrame | None = None,
                   budget: int | None = None,
                   name: str = "backfill") -> tuple[DataFrame, DataFrame]:
    """One row per entity and day from ``start`` to ``end`` (both included) with its answer.

    Days already in ``cache`` ``(*entity_cols, day, data, fetched_at)`` are not fetched again.
    With a call ``budget``, only that many uncached (day, entity) pairs are fetched, earliest
    days first; the rest stay as rows without data, marked ``over_budget``. ``fetch`` gets a
    dict of the entity's columns plus ``day``. Only answers for days before today are returned
    as new cache rows, since a day still running may change.

    Returns ``(days, new_cache_rows)``; ``days`` carries ``status`` (``cached``, ``fetched``,
    ``failed`` or ``over_budget``), ``data``, ``error`` and ``fetched_at``.
    """
    ship_library(entities.sparkSession)
    if end < start:
        raise ValueError(f"end {end} is before start {start}")
    keys = [*entity_cols, "day"]
    grid = entities.select(*entity_cols).distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    todo = grid
    if cache is not None:
        cache = _latest(cache.select(*keys, "data", "fetched_at"), keys)
        todo = todo.join(cache.select(*keys), keys, "left_anti")
    if budget is not None:
        # A call budget is what a service allows in one run: a small top-k, kept per partition.
        todo = todo.orderBy("day", *entity_cols).limit(int(budget))
    schema = StructType(todo.schema.fields + ANSWER_FIELDS)
    calls = write_table(todo.mapInPandas(lambda it: _call_each(it, fetch), schema),
                        f"{name}_calls")
    answers = calls.withColumn(
        "status", F.when(F.col("error").isNull(), "fetched").otherwise("failed"))
    if cache is not None:
        answers = answers.unionByName(cache.select(
            *keys, "data", F.lit(None).cast("string").alias("error"), "fetched_at",
            F.lit("cached").alias("status")))
    days = grid.join(answers, keys, "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit("over_budget")))
    new_cache = calls.where(F.col("error").isNull() & (F.col("day") < F.current_date())).select(
        *keys, "data", "fetched_at")
    return days, new_cache
