"""Near-duplicate embeddings of equal label, by a pigeonhole join over subspaces.

Unit vectors with cosine c or more lie within a squared distance of 2 - 2c. After a rotation that
spreads their length evenly, they are cut into blocks. Two close vectors can't exceed a block's
proportional share of the squared distance in every block, so a range join within each block, under
that share, finds all of them. The union is verified by the exact cosine.

For the range join, the vectors of a label are dealt in the order of the block's first coordinate
into tiles of bounded size; two tiles meet if their ranges come near enough. So a label of any size is
spread over many tasks, and a task never holds more than two tiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.shared import connected_components
from skerry.operators.positions import position_within_groups
from skerry.session import cut_lineage
from skerry.tables import load

BLOCKS = 4
TILE = 2048
_SLACK = 1e-5  # the blocks' distances are computed in 32 bits


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def edges(size: int) -> np.ndarray:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def tile_links(left: np.ndarray, right: np.ndarray | None, block: int,
               least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) of two tiles (or of one, i < j) that this block is the first to find.

    A pair that several blocks find counts in the first of them, so the union needs no further
    step to remove repeats.
    """
    one, two = _unit(left), None if right is None else _unit(right)
    other = one if two is None else two
    size = one.shape[1]
    turned, cuts = rotation(size), edges(size)
    shares = (2 - 2 * least_cosine) * np.diff(cuts) / size + _SLACK
    a, b = (one @ turned).astype(np.float32), (other @ turned).astype(np.float32)
    part = slice(cuts[block], cuts[block + 1])
    mine, theirs = a[:, part], b[:, part]
    square = (theirs ** 2).sum(axis=1)
    found = [], []
    for at in range(0, len(mine), 128):
        rows = mine[at:at + 128]
        near = (rows ** 2).sum(axis=1)[:, None] + square - 2 * rows @ theirs.T <= shares[block]
        if two is None:
            near &= np.arange(len(other)) > np.arange(at, at + len(rows))[:, None]
        i, j = np.nonzero(near)
        i += at
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            away = np.add.reduceat((a[x] - b[y]) ** 2, cuts[:-1], axis=1)
            new = (away[:, :block] > shares[:block]).all(axis=1)
            x, y = x[new], y[new]
            close = np.einsum("ij,ij->i", one[x], other[y]) >= least_cosine
            found[0].append(x[close])
            found[1].append(y[close])
    return tuple(np.concatenate(f) if f else np.zeros(0, np.int64) for f in found)


def _labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches by the links (i, j)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        label = label[label]
        if (label == before).all():
            return label


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", least_cosine: float = 0.93) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows of equal label whose cosine is at least ``least_cosine``,
    ``component_id`` is the smallest id reachable by such links, and ``kept`` marks the rows that
    name their component. Vectors of different sizes are never linked. Null, empty and zero
    vectors, vectors with a null or non-finite component, rows without a label and rows without an
    id link with nothing. Equal vectors are compared once and counted as often as they occur, also
    under one id. An empty table gives an empty result.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.exists(value, lambda x: x != 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.when(F.coalesce(sound, F.lit(False)), value).alias("v"))
    rows = rows.groupBy("id", "label", "v").agg(F.count(F.lit(1)).alias("rows"))
    distinct = cut_lineage(rows.where("v IS NOT NULL").groupBy("label", "v").agg(
        F.min("id").alias("first"), F.sum("rows").alias("copies")))

    blocks = cut_lineage(_tiles(distinct))
    shared = blocks.groupBy("label", "size", "block", "tile").agg(
        F.min("x").alias("low"), F.max("x").alias("high"))
    widest = F.ceil(F.col("p.size") / F.least(F.col("p.size"), F.lit(BLOCKS))) / F.col("p.size")
    reach = F.sqrt((2 - 2 * least_cosine) * widest + _SLACK) + 1e-6
    group = ["label", "size", "block"]
    meetings = shared.alias("p").join(shared.alias("q"), [
        *(F.col(f"p.{c}") == F.col(f"q.{c}") for c in group), F.col("p.tile") <= F.col("q.tile"),
        F.col("q.low") - F.col("p.high") <= reach]).select(
        *(F.col(f"p.{c}") for c in group), F.col("p.tile").alias("one"), F.col("q.tile").alias("two"))
    sides = meetings.select(*group, "one", "two", F.explode(F.array_distinct(F.array("one", "two"))
                                                            ).alias("tile"))
    dealt = blocks.join(sides, [*group, "tile"]).select(
        *group, "one", "two", "tile", "first", "copies", "v")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["tile"] == rows["one"]
        rows = pd.concat([rows[first], rows[~first]], ignore_index=True)
        v, cut = np.stack(rows["v"].to_numpy()), int(first.sum())
        i, j = tile_links(v[:cut], v[cut:] if cut < len(v) else None, rows["block"].iloc[0],
                          least_cosine)
        j = j + cut if cut < len(v) else j
        copies, ids = rows["copies"].to_numpy(), rows["first"].to_numpy()
        links = np.bincount(i, copies[j], len(v)) + np.bincount(j, copies[i], len(v))
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": ids[linked], "b": ids[_labels(len(v), i, j)[linked]],
                             "links": links[linked].astype(np.int64)})

    kind = vectors.schema[id_col].dataType.simpleString()
    found = cut_lineage(dealt.groupBy(*group, "one", "two").applyInPandas(
        compare, f"a {kind}, b {kind}, links long"))
    more = found.groupBy("a").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "a", "b")
    judged = (distinct.join(more, F.col("first") == F.col("a"), "left")
              .join(parts, F.col("first") == F.col("node"), "left")
              .select(F.col("label").alias("l"), F.col("v").alias("w"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    out = rows.join(judged, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left")
    return out.withColumn("row", F.explode(F.expr("sequence(1, rows)"))).select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))


def _tiles(distinct: DataFrame) -> DataFrame:
    """Each vector once a block, with its place on the block's first axis and its tile there."""
    @F.pandas_udf("array<double>")
    def places(vectors: pd.Series) -> pd.Series:
        found = []
        for v in vectors:
            turned = _unit(np.asarray(v, float)[None])[0] @ rotation(len(v))
            found.append(turned[edges(len(v))[:-1]])
        return pd.Series(found)

    axes = distinct.withColumn("size", F.size("v")).select(
        "*", F.posexplode(places("v")).alias("block", "x"))
    placed = position_within_groups(axes, ["label", "size", "block"], ["x", "first"])
    return placed.withColumn("tile", F.floor(F.col("pos") / TILE)).drop("pos")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of at least 0.93 to another."""
    return near_duplicates(load(spark, data_dir, "embeddings"))
