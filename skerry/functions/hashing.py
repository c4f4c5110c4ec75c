"""Stable hash buckets for pseudonymisation (reproducible across processes and engines)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_value(value: Column, salt: str = "") -> Column:
    """The first 8 hex digits of md5(salt + value) (UTF-8) read as an unsigned integer."""
    text = F.concat(F.lit(salt), value) if salt else value
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def md5_bucket(value: Column, size: int | Column, salt: str = "") -> Column:
    """``md5_prefix_value(value) mod size``: equal values always share a bucket."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    return F.pmod(md5_prefix_value(value, salt), size_col.cast("long"))


def is_blank(value: Column) -> Column:
    """Null, empty or white space only."""
    return value.isNull() | (F.trim(value) == "")
