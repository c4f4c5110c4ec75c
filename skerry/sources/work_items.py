"""Landed work-tracker items (epics, milestones, stories) as tables.

Each landed page holds a JSON array of items. Every item becomes one row with a column per
key seen among the items of that kind (nested values stay JSON text) and the ``query_date`` of
the run. Epic text is folded to ASCII; story text is folded everywhere, nested values and key
names included; milestones are kept as they are.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from skerry.functions.json import is_json
from skerry.session import ship_library

from skerry.sources.landed import latest_pages, split_valid

ITEMS = ArrayType(MapType(StringType(), StringType()))
FOLDED_KINDS = {"epics": "values", "stories": "all", "milestones": "none"}


def fold_text(text: str | None) -> str | None:
    """Compatibility-decompose and drop every non-ASCII character ("Crème" -> "Creme")."""
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(StringType())
def ascii_fold(texts: pd.Series) -> pd.Series:
    """Column form of :func:`fold_text`, in Arrow batches."""
    return texts.map(fold_text, na_action="ignore")


def _needs_fold(c: Column) -> Column:
    # Folding only changes text holding a non-ASCII character; skip Python for the rest.
    return c.rlike("[^\\x00-\\x7F]")


def _folded(c: Column) -> Column:
    return F.when(_needs_fold(c), ascii_fold(c)).otherwise(c)


def flatten_work_items(pages: DataFrame, kind: str, query_date: dt.datetime | None = None) -> DataFrame:
    """One row per item of the latest valid pages of ``kind`` (``epics``, ``milestones`` or
    ``stories``), a column per item key, plus ``query_date`` (now unless given)."""
    ship_library(pages.sparkSession)
    if kind not in FOLDED_KINDS:
        raise ValueError(f"kind must be one of {sorted(FOLDED_KINDS)}")
    valid, _ = split_valid(latest_pages(pages, kind))
    items = valid.select(F.explode(F.from_json("payload", ITEMS)).alias("item"))
    mode = FOLDED_KINDS[kind]
    if mode == "all":
        # Keys and nested text are folded together: the item is folded as JSON text (written
        # back by Spark with its characters unescaped) and parsed again.
        items = items.select(F.from_json(_folded(F.to_json("item")), MapType(StringType(), StringType()))
                             .alias("item"))
    keys = sorted(r[0] for r in items.select(F.explode(F.map_keys("item"))).distinct().collect())
    when = F.lit(query_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    cols = []
    for k in keys:
        v = F.col("item").getItem(k)
        if mode == "values":
            # Epics fold their own text only; nested objects and lists are left as they are.
            nested = is_json(v) & (v.startswith("{") | v.startswith("["))
            v = F.when(nested, v).otherwise(_folded(v))
        cols.append(v.alias(k))
    return items.select(*cols, when.alias("query_date"))
