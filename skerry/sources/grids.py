"""Landed spreadsheet rows as tables.

A spreadsheet service hands back each sheet as a list of rows of cell texts. Landed, that is a
table ``(sheet, row_no, cells)`` with ``cells`` an array of strings. ``read_grids`` turns it into
a table by one of three layouts:

* ``first-row-header``: the first row of each sheet names the columns, as unique slugs;
* ``no-header``: columns are numbered ``1..n``, ``n`` being the width of the sheet's first row;
* ``json``: one ``json`` column holding each row's cells as a JSON array.

In the first two layouts a row shorter than the header leaves the last columns null and cells
beyond the header are dropped. Sheets with different headers share one output table whose
columns are the union of their columns.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from skerry.session import ship_library

LAYOUTS = ("first-row-header", "no-header", "json")
# Sheets whose header rows are broadcast to the data rows; more go through a shuffle join.
BROADCAST_SHEETS = 100_000


def slug(text: str | None, max_length: int | None = None, separator: str = "_",
         lowercase: bool = False) -> str:
    """ASCII slug of a header cell: accents folded, runs of other characters turned into one
    ``separator``, cut to ``max_length`` characters if given; an empty result is ``none``."""
    text = unicodedata.normalize("NFKD", text or "").encode("ascii", "ignore").decode("ascii")
    text = text.replace("'", "")
    if lowercase:
        text = text.lower()
    text = re.sub(r"[^-a-zA-Z0-9]+", "-", text)
    text = re.sub(r"-{2,}", "-", text).strip("-")
    if max_length:
        text = text[:max_length].strip("-")
    return text.replace("-", separator) or "none"


RESERVED = ("sheet", "row_no")


def unique_slugs(cells: list[str | None], first_suffix: int = 1, **slug_options) -> list[str]:
    """Slugs of a header row, made unique by the first free ``_<n>`` suffix, counting from
    ``first_suffix``. Column names that differ only in case count as equal, as they do in tables."""
    taken = set(RESERVED)
    out = []
    for cell in cells:
        base = slug(cell, **slug_options)
        name, i = base, first_suffix - 1
        while name.lower() in taken:
            i += 1
            name = f"{base}_{i}"
        taken.add(name.lower())
        out.append(name)
    return out


@F.pandas_udf(ArrayType(StringType()))
def _header_slugs(headers: pd.Series) -> pd.Series:
    return headers.map(lambda cells: unique_slugs(list(cells)))


def _headers(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("sheet").agg(F.min("row_no").alias("row_no"))
    headers = rows.join(first, ["sheet", "row_no"]).select(
        "sheet", F.col("row_no").alias("header_row"), F.col("cells").alias("header"))
    if headers.count() <= BROADCAST_SHEETS:
        headers = F.broadcast(headers)
    return headers


def read_grids(rows: DataFrame, layout: str = "first-row-header") -> DataFrame:
    """Table of landed sheet rows ``(sheet, row_no, cells)`` in the chosen ``layout``.

    The result keeps ``sheet`` and ``row_no`` first. Only the header rows (one per sheet) are
    brought to the driver's attention, to name the output columns; data rows stay distributed.
    """
    ship_library(rows.sparkSession)
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    if layout == "json":
        return rows.select("sheet", "row_no", F.to_json("cells").alias("json"))
    headers = _headers(rows)
    if layout == "no-header":
        width = F.size("header")
        n = headers.agg(F.max(width)).first()[0] or 0
        joined = rows.join(headers, "sheet")
        return joined.select("sheet", "row_no", *[
            F.when(F.lit(i) <= width, F.try_element_at("cells", F.lit(i))).alias(str(i))
            for i in range(1, n + 1)])
    headers = headers.withColumn("slugs", _header_slugs("header"))
    names = [r.name for r in headers.select(F.posexplode("slugs").alias("pos", "name"))
             .groupBy(F.lower("name")).agg(F.min(F.struct("pos", "name")).alias("first"))
             .select("first.*").orderBy("pos", "name").collect()]
    joined = rows.join(headers, "sheet").where(F.col("row_no") > F.col("header_row"))
    n = F.least(F.size("slugs"), F.size("cells"))
    cells = F.map_from_arrays(F.slice(F.transform("slugs", F.lower), 1, n), F.slice("cells", 1, n))
    return joined.withColumn("__cells", cells).select(
        "sheet", "row_no", *[F.col("__cells").getItem(name.lower()).alias(name) for name in names])
