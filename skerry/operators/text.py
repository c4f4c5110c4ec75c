"""Text corpora: line splitting and removal of book boilerplate (header, footer, legal text).

The boilerplate rule reads like a sequential loop but is expressed with running aggregates
per book (see ``prefix_aggregates``), so books are processed in parallel and even one huge
book is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.positions import position_within_groups, prefix_aggregates


def read_text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, id, text)``: one row per non-empty line, split on CR or LF, numbered from 0.

    A CRLF pair leaves an empty line between, which is dropped like any empty line; lines of
    spaces are kept. The split and numbering happen inside each row (no shuffle).
    """
    lines = F.filter(F.split(F.col(text_col), "[\\r\\n]"), lambda x: x != "")
    return docs.select(F.col(id_col).alias(id_col), F.posexplode(lines).alias("id", "text")).select(
        id_col, F.col("id").cast("int").alias("id"), "text")


@dataclass
class BookMarkers:
    """Line prefixes (and the legal-block closing suffix) that delimit a book's body."""

    start: Sequence[str] = ("*** START OF THE FREE LIBRARY EDITION",)
    end: Sequence[str] = ("*** END OF THE FREE LIBRARY EDITION",)
    legal_start: Sequence[str] = ("<<THIS ELECTRONIC EDITION IS LICENSED",)
    legal_end_suffix: Sequence[str] = ("SERVICE THAT CHARGES FOR DOWNLOAD TIME>>",)
    metadata: dict = field(default_factory=lambda: {
        "author": ("Author:", "by ", "By "),
        "title": ("Title:",),
        "release_date": ("Release Date:",),
    })
    header_limit: int = 600
    footer_minimum: int = 100


def _any_prefix(t: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | t.startswith(p)
    return cond


def _any_suffix(t: Column, suffixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | t.endswith(s)
    return cond


def annotate_book_lines(lines: DataFrame, markers: BookMarkers = BookMarkers(),
                        book: str = "book_id", line_no: str = "line_no",
                        text: str = "text") -> DataFrame:
    """Per line: the text without one trailing CR, marker flags, ``legal`` and ``n`` (the
    number of earlier lines that are neither start markers nor legal), plus the book's
    ``footer`` and ``header_end`` line numbers (null when absent)."""
    t = F.regexp_replace(F.col(text), "\\r\\z", "")
    flagged = lines.select(
        F.col(book).alias("book_id"), F.col(line_no).alias("line_no"), t.alias("t"))
    flagged = (flagged
               .withColumn("is_start", _any_prefix(F.col("t"), markers.start))
               .withColumn("is_end", _any_prefix(F.col("t"), markers.end))
               .withColumn("is_ls", _any_prefix(F.col("t"), markers.legal_start))
               .withColumn("is_le", _any_suffix(F.col("t"), markers.legal_end_suffix)))
    scanned = prefix_aggregates(flagged, ["book_id"], ["line_no"], [
        ("__ls", "max", F.when(F.col("is_ls"), F.col("line_no")), True),
        ("__le", "max", F.when(F.col("is_le"), F.col("line_no")), False),
    ])
    legal = F.col("__ls").isNotNull() & (F.col("__le").isNull() | (F.col("__le") < F.col("__ls")))
    scanned = scanned.withColumn("legal", legal).drop("__ls", "__le")
    counted = prefix_aggregates(scanned, ["book_id"], ["line_no"], [
        ("n", "sum", F.when(~F.col("is_start") & ~F.col("legal"), 1).otherwise(0), False),
    ])
    active = F.col("is_start") & (F.col("n") <= markers.header_limit)
    counted = counted.withColumn("active_start", active)
    footers = (counted.where(F.col("is_end") & (F.col("n") >= markers.footer_minimum)
                             & ~F.col("active_start"))
               .groupBy("book_id").agg(F.min("line_no").alias("footer")))
    with_footer = counted.join(footers, "book_id", "left")
    before_footer = F.col("footer").isNull() | (F.col("line_no") < F.col("footer"))
    headers = (with_footer.where(F.col("active_start") & before_footer)
               .groupBy("book_id").agg(F.max("line_no").alias("header_end")))
    return with_footer.join(headers, "book_id", "left")


def strip_boilerplate(lines: DataFrame, markers: BookMarkers = BookMarkers(), **cols) -> DataFrame:
    """Body lines of each book: the non-legal lines strictly between the header end and the
    footer (to the end when there is no footer), renumbered ``id`` from 0."""
    a = annotate_book_lines(lines, markers, **cols)
    body = a.where(~F.col("legal")
                   & (F.col("header_end").isNull() | (F.col("line_no") > F.col("header_end")))
                   & (F.col("footer").isNull() | (F.col("line_no") < F.col("footer"))))
    numbered = position_within_groups(body.select("book_id", "line_no", "t"), ["book_id"],
                                      ["line_no"], out="id")
    return numbered.select("book_id", F.col("id").cast("int").alias("id"), F.col("t").alias("text"))


def header_metadata(lines: DataFrame, markers: BookMarkers = BookMarkers(), **cols) -> DataFrame:
    """One row per book with each metadata field from its first matching header line.

    Lines count while at most ``header_limit`` lines have been kept and before the footer.
    The marker prefix is removed without trimming; a missing field is null.
    """
    a = annotate_book_lines(lines, markers, **cols)
    seen = a.where((F.col("n") <= markers.header_limit)
                   & (F.col("footer").isNull() | (F.col("line_no") < F.col("footer"))))
    aggs = []
    for name, prefixes in markers.metadata.items():
        value = None
        for p in prefixes:
            branch = F.when(F.col("t").startswith(p), F.substring(F.col("t"), len(p) + 1, 1 << 30))
            value = branch if value is None else F.coalesce(value, branch)
        aggs.append(F.min_by(value, F.when(value.isNotNull(), F.col("line_no"))).alias(name))
    books = lines.select(F.col(cols.get("book", "book_id")).alias("book_id")).distinct()
    return books.join(seen.groupBy("book_id").agg(*aggs), "book_id", "left")
