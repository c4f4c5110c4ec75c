"""Strict checks of JSON text: one whole value and nothing after it."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; false for null.

    Spark's parsers stop after the first value. Inside brackets anything that follows it breaks the
    array, so the text is counted as the only member of one.

    Objects may repeat a key. Spark refuses that unless the session allows it, so this does.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.try_parse_json(text).isNotNull(), F.lit(False))


def is_json_array(text: Column) -> Column:
    return is_json(text) & text.rlike(r"^[ \t\r\n]*\[")
