"""Sparse-vector text (LIBSVM) as tables: a label and index:value tokens per line.

Lines come as a table ``(file_name, line_no, line)``; ``read_lines`` builds it from files.
Parsing is per line with array expressions (no shuffle): the label is the first token, then
tokens are kept up to the first bad one. Damaged lines are reported, never silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, MapType

DEFAULT_MAX_FEATURES = 2000
LOOKUP_PARTS = 64


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` from text files, numbering lines from 1 per file.

    Files are read whole (one task per file) so that line numbers are exact.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value"))
    lines = whole.select("file_name", F.posexplode(F.split("value", "\\n")).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("line", "\\r$", "").alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add parse results: ``Label``, ``__tokens``, ``__bad`` (0-based position of the first bad
    token or null) and ``__entries`` (valid (index, value, position) structs)."""
    tokens = F.split(F.regexp_replace("line", "^\\s+|\\s+$", ""), "\\s+")
    parsed = lines.withColumn("__tokens", tokens)
    first = F.col("__tokens")[0]
    label = F.when(~first.contains(":") & (first != ""), first.try_cast("double"))
    # Each token is read once, into a column that the next steps share.
    read = F.transform(F.slice("__tokens", 2, 1 << 30), lambda t, i: F.struct(
        F.when(t.rlike("^[0-9]+:.+$"), F.substring_index(t, ":", 1).try_cast("int")).alias("k"),
        (i + 1).alias("pos"),
        F.substring(t, F.instr(t, ":") + 1, 1 << 30).try_cast("double").alias("v")))
    parsed = parsed.withColumns({"Label": label, "__read": read})
    ok = F.transform("__read", lambda e: F.coalesce(e["k"] > 0, F.lit(False)) & e["v"].isNotNull())
    bad_pos = F.array_position(ok, False)  # 1-based within the read tokens, 0 when none
    parsed = parsed.withColumn("__bad", F.when(bad_pos > 0, bad_pos.cast("int")))
    good = F.slice("__read", 1, F.coalesce(F.col("__bad") - 1, F.size("__read")))
    return parsed.withColumn("__entries", F.when(F.col("Label").isNotNull(), good)).drop("__read")


def read_libsvm_map(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, Label, Features)`` with every valid token in an index-to-value
    map (a repeated index keeps its last value); lines without a label are skipped."""
    parsed = parse_lines(lines).where(F.col("Label").isNotNull())
    # Sorted by (index, position) in a column of their own: within the filter, every entry would sort them again.
    parsed = parsed.withColumn("__entries", F.sort_array("__entries"))

    def is_last(e: Column, i: Column) -> Column:
        following = F.try_element_at("__entries", (i + 2).cast("int"))["k"]
        return F.coalesce(following != e["k"], F.lit(True))

    features = F.map_from_entries(F.transform(F.filter("__entries", is_last),
                                              lambda e: F.struct(e["k"], e["v"])))
    return parsed.select("file_name", "line_no", "Label",
                         features.cast(MapType(IntegerType(), DoubleType())).alias("Features"))


def first_indices(mapped: DataFrame, parsed: DataFrame, max_features: int) -> list[int]:
    """The first ``max_features`` distinct indices in order of first appearance."""
    # Line and position as one number: Spark would sort all entries to find the least of several values.
    # The outer form of inline reads each line once; for the other, Spark first reads it to see if it has entries.
    line = F.coalesce(F.col("line_no").cast("long"), F.lit(-(1 << 31) - 1))
    seen = (parsed.where(F.col("Label").isNotNull())
            .select("file_name", line.alias("line"), F.inline_outer("__entries")).where("k IS NOT NULL")
            .groupBy("file_name", "k").agg(F.min(F.shiftleft("line", 31) + F.col("pos")).alias("place"))
            .groupBy("k").agg(F.min(F.struct("file_name", "place")).alias("first")))
    top = seen.orderBy("first").limit(max_features).collect()
    return [r.k for r in top]


def _placed(features: Column, places: dict[int, int]) -> Column:
    """The (place, value) pairs of the features that have a place, in order of their indices."""
    # Spark searches a map key by key, so the places are dealt to many small maps. No index is 0.
    parts: list[list[int]] = [[0, -1] for _ in range(LOOKUP_PARTS)]
    for k, place in places.items():
        parts[k % LOOKUP_PARTS] += [k, place]
    lookup = F.array(*[F.create_map(*[F.lit(x) for x in part]) for part in parts])
    pairs = F.transform(F.map_entries(features), lambda e: F.struct(
        F.try_element_at(F.get(lookup, e["key"] % LOOKUP_PARTS), e["key"]).alias("place"), e["value"].alias("value")))
    return F.filter(pairs, lambda e: e["place"].isNotNull())


def read_libsvm_wide(lines: DataFrame, max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """``Label`` plus one DOUBLE column per feature index for the first ``max_features``
    indices seen (file, line, position order); an absent feature is null.

    Finding the columns is an eager, capped job: at most ``max_features`` indices are read
    back to the driver.
    """
    mapped = read_libsvm_map(lines)
    indices = first_indices(mapped, parse_lines(lines), max_features)
    places = {k: i for i, k in enumerate(sorted(indices))}
    placed = mapped.withColumn("__placed", _placed(F.col("Features"), places))

    def after_gap(e: Column, i: Column) -> Column:
        before = F.coalesce(F.get("__placed", i - 1)["place"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(None).cast("double"), e["place"] - before - 1), F.array(e["value"]))

    # One array with a place for each column: looking up each column in the map would search it thousands of times.
    filled = placed.withColumn("__values", F.flatten(F.transform("__placed", after_gap)))
    return filled.select("file_name", "line_no", "Label",
                         *[F.get("__values", F.lit(places[k])).alias(str(k)) for k in indices])


def libsvm_rejects(lines: DataFrame) -> DataFrame:
    """One row per damaged line: 'no label' (skipped; remainder is the whole line) or
    'bad token' (cut; ``token_pos`` is its 0-based position among all tokens and the
    remainder runs from it to the end of the line)."""
    parsed = parse_lines(lines)
    no_label = parsed.where(F.col("Label").isNull()).select(
        "file_name", "line_no", F.lit("no label").alias("reason"),
        F.lit(None).cast("int").alias("token_pos"), F.col("line").alias("remainder"))
    cut = parsed.where(F.col("Label").isNotNull() & F.col("__bad").isNotNull())
    pattern = F.concat(F.lit("^\\s*(?:\\S+\\s+){"), F.col("__bad").cast("string"),
                       F.lit("}(\\S.*)$"))
    cut = cut.select("file_name", "line_no", F.lit("bad token").alias("reason"),
                     F.col("__bad").alias("token_pos"),
                     F.call_function("regexp_extract", F.col("line"), pattern, F.lit(1))
                     .alias("remainder"))
    return no_label.unionByName(cut)

