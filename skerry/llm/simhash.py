"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of a text's shingle hashes have it.
Texts that share most shingles get fingerprints that differ in few bits. To find fingerprints at
``max_bits`` or fewer differing bits without comparing all of them, each is cut into
``max_bits + 2`` blocks: two close fingerprints agree on at least two whole blocks, so they meet
in the group of one pair of blocks, where their distance is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skerry.llm.shared import connected_components
from skerry.session import cut_lineage
from skerry.tables import load

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no words.

    A-Z is lower-cased; words are runs without ASCII white space. A text shorter than one
    shingle is hashed as a whole. Repeated shingles count as often as they occur.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    ones, n = np.zeros(64, np.int64), len(digests) // 8
    for at in range(0, len(digests), 8 << 16):  # very long texts in parts
        part = np.frombuffer(digests[at:at + (8 << 16)], np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint as a long) for every row of ``docs``."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in batch["__text"]]
            yield pd.DataFrame({id_col: batch["__id"], "fingerprint": np.array(values, np.int64)})

    return docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).mapInPandas(
        run, schema)


def block_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of every pair of blocks, when 64 bits are cut into max_bits + 2."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (member, root) that join each connected part of ``values`` (distinct, unsigned).

    The search compares each value reached with those not reached yet. In a dense group nearly
    all are reached at once, so the work stays near linear where all pairs would be quadratic.
    """
    links, left = [], values
    while left.size > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and left.size:
            near = np.bitwise_count(left ^ reached.pop()) <= max_bits
            if near.any():
                reached.extend(left[near])
                links.extend((v, root) for v in left[near])
                left = left[~near]
    return links


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_bits`` or fewer bits."""
    masks = block_masks(max_bits)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)])).alias("k")).select("k.pair", "k.key", "fingerprint")
    grouped = keyed.repartition("pair", "key").sortWithinPartitions("pair", "key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last group of a batch may go on in the next
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            pair, key = batch["pair"].to_numpy(), batch["key"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (key[1:] != key[:-1])])
            rest = batch.iloc[starts[-1]:]
            yield _group_links(batch["fingerprint"].to_numpy(), starts, max_bits)
        if rest is not None:
            yield _group_links(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]), max_bits)

    return grouped.mapInPandas(run, "a long, b long")


def _group_links(values: np.ndarray, starts: np.ndarray, max_bits: int) -> pd.DataFrame:
    """The links within each group; a group runs from one start to the next."""
    values, links = values.view(np.uint64), []
    sizes = np.diff(starts)
    twos = starts[:-1][sizes == 2]
    a, b = values[twos], values[twos + 1]
    close = np.bitwise_count(a ^ b) <= max_bits
    for i in np.flatnonzero(sizes > 2):
        links += spanning_links(values[starts[i]:starts[i + 1]], max_bits)
    more = np.array(links, np.uint64).reshape(-1, 2)
    return pd.DataFrame({"a": np.r_[a[close], more[:, 0]].view(np.int64),
                         "b": np.r_[b[close], more[:, 1]].view(np.int64)})


def _named_groups(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """(fingerprint, part, first_id) for each distinct fingerprint; linked ones share a part."""
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    parts = connected_components(close_links(firsts, max_bits), "a", "b")
    return firsts.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable by links, the row's own included.

    Equal fingerprints count once in the search, so a large group of copies costs no more than one
    document. Null and blank texts have fingerprint zero and are linked like any other. Repeated
    rows are returned as often as they occur. A row without an id gets the component of its
    fingerprint, null if no row with an id is linked. An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    named = _named_groups(prints, id_col, max_bits)
    ids = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "part").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id, or without an id, each keep a
    row unless they are near duplicates. A group keeps a row without an id only if none has one.
    """
    texts = F.coalesce(F.xxhash64(text_col), F.lit(0))
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), texts.alias("hash"))
    prints = cut_lineage(fingerprints(docs.select(row.alias("row"), text_col), "row", text_col, shingle_words))
    groups = _named_groups(prints, "row", max_bits)
    kept = groups.groupBy("part").agg(F.min("first_id").alias("kept")).select("kept")
    return (docs.withColumn("__row", row).join(kept, F.col("__row") == F.col("kept"), "left_semi")
            .dropDuplicates(["__row"]).select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing bits."""
    return near_duplicates(load(spark, data_dir, "documents"))
