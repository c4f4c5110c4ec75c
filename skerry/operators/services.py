"""Talking to remote services from Spark tasks: pushing rows in batches, scoring rows in
batches, and landing every page of paged feeds.

The service itself is a caller-supplied, picklable object or callable; the library decides
what is sent, in which batches and in which tasks. Every job writes its log or its results as a
table before anything reads them, so a later action never repeats the calls. A task that is
retried after losing its executor sends its batches again: targets should accept repeated
batches (at-least-once delivery).
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DateType, DoubleType, FloatType,
                               IntegerType, LongType, MapType, ShortType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

from skerry.session import ship_library, spread, write_table


class RowTarget(Protocol):
    """A remote table that accepts rows: ``exists()``, ``recreate(columns)`` and
    ``send(rows)`` with ``columns`` a list of ``{"name", "dataType"}`` and ``rows`` a list of
    JSON-ready dicts."""

    def exists(self) -> bool: ...

    def recreate(self, columns: list[dict]) -> None: ...

    def send(self, rows: list[dict]) -> None: ...


_TARGET_TYPES = {ByteType: "Int64", ShortType: "Int64", IntegerType: "Int64", LongType: "Int64",
                 FloatType: "Double", DoubleType: "Double", BooleanType: "Boolean",
                 DateType: "DateTime", TimestampType: "DateTime", TimestampNTZType: "DateTime"}


def target_columns(schema: StructType) -> list[dict]:
    """Column declarations of the target: integers, doubles, booleans, date-times, else text."""
    return [{"name": f.name, "dataType": _TARGET_TYPES.get(type(f.dataType), "String")}
            for f in schema.fields]


def json_rows(df: DataFrame) -> DataFrame:
    """One ``row`` column of JSON text per row, with ISO date-times and nested values kept as
    JSON; missing values are written as null. Conversion runs in the JVM."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false",
                                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("row"))


def _send_batches(batches: Iterator[pd.DataFrame], target: RowTarget,
                  batch_size: int) -> Iterator[pd.DataFrame]:
    pending: list[dict] = []
    log = []

    def flush():
        error = None
        try:
            target.send(pending)
        except Exception as exc:  # a refused batch is logged with its size
            error = f"{type(exc).__name__}: {exc}"
        log.append((len(pending), error))

    for pdf in batches:
        for text in pdf["row"]:
            pending.append(json.loads(text))
            if len(pending) == batch_size:
                flush()
                pending = []
    if pending:
        flush()
    yield pd.DataFrame(log, columns=["rows", "error"])


def push_rows(df: DataFrame, target: RowTarget, batch_size: int = 100, mode: str = "append",
              name: str = "push_log") -> DataFrame:
    """Send the rows of ``df`` to ``target`` as typed JSON batches of ``batch_size`` rows.

    ``overwrite`` recreates the target with the columns of ``df`` first; ``append`` requires
    the target to exist. Each partition sends its own batches and flushes its last, shorter
    one. Returns the batch log ``(rows, error)``, written as a table.
    """
    ship_library(df.sparkSession)
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    if mode == "overwrite":
        target.recreate(target_columns(df.schema))
    elif not target.exists():
        raise RuntimeError("the target does not exist; push in overwrite mode to create it")
    size = int(batch_size)
    sent = json_rows(df).mapInPandas(lambda it: _send_batches(it, target, size),
                                     "rows long, error string")
    return write_table(sent, name)


def append_and_copy(df: DataFrame, target: RowTarget, batch_size: int = 50,
                    name: str = "sheet_copy") -> tuple[DataFrame, DataFrame]:
    """Write ``df`` unchanged as a table, then append its rows to ``target`` with date-times as
    ISO text. Both steps read the one written copy. Returns ``(copy, batch_log)``."""
    copy = write_table(df, name)
    return copy, push_rows(copy, target, batch_size, "append", name + "_push_log")


def _score_batches(batches: Iterator[pd.DataFrame], score: Callable[[list[dict]], list[dict]],
                   batch_size: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), batch_size):
            chunk = pdf.iloc[start:start + batch_size]
            rows = [json.loads(t) for t in chunk["row"]]
            try:
                answers = score(rows)
                error = None
            except Exception as exc:  # the whole batch failed; its rows carry the error
                answers, error = [{}] * len(rows), f"{type(exc).__name__}: {exc}"
            yield pd.DataFrame({
                "__rid": chunk["__rid"].to_numpy(),
                "prediction": [a.get("prediction") for a in answers],
                "probabilities": [a.get("probabilities") for a in answers],
                "error": [error] * len(rows)})


def score_batches(df: DataFrame, score: Callable[[list[dict]], list[dict]],
                  features: list[str] | None = None, batch_size: int = 100,
                  name: str = "scores") -> DataFrame:
    """Send rows in batches to a remote scorer and append its answers.

    ``score`` gets a list of row dicts (the ``features`` columns, by default all) and returns
    one answer per row with ``prediction`` and ``probabilities`` (class to probability). The
    answers are written as a table, then each class becomes a ``proba_<class>`` column; the
    class list is read from the written answers. A failed batch leaves its rows unscored with
    the error.
    """
    ship_library(df.sparkSession)
    features = features or df.columns
    keyed = df.withColumn("__rid", F.monotonically_increasing_id())
    keyed = write_table(keyed, name + "_input")  # fixed row ids for the join back
    payload = keyed.select("__rid", F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in features]), {"ignoreNullFields": "false"}).alias("row"))
    schema = StructType([StructField("__rid", LongType()), StructField("prediction", StringType()),
                         StructField("probabilities", MapType(StringType(), DoubleType())),
                         StructField("error", StringType())])
    size = int(batch_size)
    answers = write_table(payload.mapInPandas(lambda it: _score_batches(it, score, size), schema),
                          name)
    classes = sorted(r[0] for r in answers.select(F.explode(F.map_keys("probabilities")))
                     .distinct().collect())
    scored = answers.select("__rid", "prediction", "error", *[
        F.col("probabilities").getItem(c).alias(f"proba_{c}") for c in classes])
    return keyed.join(scored, "__rid", "left").drop("__rid")


# Paging styles: how the next request follows from a page. Each takes the parsed page and the
# state used to fetch it, and returns the next state, or None when the feed is exhausted.
def next_page_number(page: dict, state, items: str = "items"):
    """Page numbers 1, 2, ... until a page without items."""
    return (state or 1) + 1 if page.get(items) else None


def next_offset_token(page: dict, state, key: str = "offset"):
    """An offset token handed back by the page, until it is missing."""
    return page.get(key) or None


def next_start(page: dict, state, key: str = "next_start"):
    """A start position handed back by the page, until it is missing."""
    return page.get(key)


def next_url(page: dict, state, key: str = "next_page_url"):
    """A next-page URL handed back by the page, until it is missing or empty."""
    return page.get(key) or None


def next_cursor(page: dict, state, key: str = "next_cursor"):
    """A cursor handed back by the page, until it is 0."""
    cursor = page.get(key)
    return None if cursor in (None, 0, "0") else cursor


PAGING = {"page_number": next_page_number, "offset": next_offset_token, "start": next_start,
          "next_url": next_url, "cursor": next_cursor}

PAGES_SCHEMA = "seed string, page_no int, payload string, fetched_at timestamp, error string"
PAGES_AT_ONCE = 100  # fetched pages that a task holds before it hands them on


def _feed_pages(seed: str, fetch: Callable[[str, object], str], paging: Callable[[dict, object], object],
                limit: int | None) -> Iterator[tuple]:
    state, page_no = None, 1
    while limit is None or page_no <= limit:
        try:
            text = fetch(seed, state)
            error = None
        except Exception as exc:  # the feed stops at a failed page, which is kept
            text, error = None, f"{type(exc).__name__}: {exc}"
        yield seed, page_no, text, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), error
        if error is not None:
            return
        try:
            page = json.loads(text)
        except ValueError:
            return
        state = paging(page if isinstance(page, dict) else {}, state)
        if state is None:
            return
        page_no += 1


def _fetch_pages(batches: Iterator[pd.DataFrame], fetch: Callable[[str, object], str],
                 paging: Callable[[dict, object], object], limit: int | None) -> Iterator[pd.DataFrame]:
    pages = (page for pdf in batches for seed in pdf["seed"] for page in _feed_pages(seed, fetch, paging, limit))
    while some := list(islice(pages, PAGES_AT_ONCE)):
        yield pd.DataFrame(some, columns=["seed", "page_no", "payload", "fetched_at", "error"])


def read_paged(seeds: DataFrame, fetch: Callable[[str, object], str], paging: str = "page_number",
               limit: int | None = None, name: str = "landed_pages") -> DataFrame:
    """Land every page of the feeds named in ``seeds.seed`` as ``(seed, page_no, payload,
    fetched_at, error)``.

    ``fetch(seed, state)`` returns a page's text; ``state`` is None for the first page and then
    what the ``paging`` style derives from the previous page. Feeds are spread over tasks (the
    pages of one feed are fetched in order, since each request depends on the previous page);
    ``limit`` caps pages per feed when the service asks for it. The pages are written as a
    table and returned from there.
    """
    ship_library(seeds.sparkSession)
    step = PAGING[paging]
    feeds = spread(seeds.select(F.col("seed").cast("string")).where(F.col("seed").isNotNull()).distinct())
    pages = feeds.mapInPandas(lambda it: _fetch_pages(it, fetch, step, limit), PAGES_SCHEMA)
    return write_table(pages, name)
