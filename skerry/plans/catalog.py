"""Catalog jobs over the order tables: artists' tracks, supplier neighbours, keyword search
and best reference matches, each with its DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import catalog
from skerry.tables import load


def expand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers as artists, their orders as albums, line items as tracks; a track has lyrics
    when its part is known (the part's name is the text, large parts are flagged)."""
    orders = load(spark, data_dir, "orders")
    items = load(spark, data_dir, "lineitem")
    track_id = F.concat(F.col("l_orderkey").cast("string"), F.lit(":"),
                        F.col("l_linenumber").cast("string"))
    tracks = orders.join(items, F.col("o_orderkey") == F.col("l_orderkey")).select(
        F.col("o_custkey").alias("artist_id"), track_id.alias("track_id"),
        F.col("o_orderkey").alias("album_id"), F.col("l_quantity").alias("track_rating"),
        F.col("l_extendedprice").alias("num_favourite"), "l_partkey")
    parts = load(spark, data_dir, "part").select(
        F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("lyrics_body"),
        (F.col("p_size") > 40).alias("explicit"))
    return catalog.expand_catalog(load(spark, data_dir, "customer"), "c_custkey", tracks, parts,
                                  "l_partkey").drop("l_partkey")


EXPAND_CATALOG_SQL = """
SELECT c.c_custkey AS artist_id, l.l_orderkey || ':' || l.l_linenumber AS track_id,
       o.o_orderkey AS album_id, l.l_quantity AS track_rating, l.l_extendedprice AS num_favourite,
       p.p_name AS lyrics_body, p.p_size > 40 AS explicit
FROM (SELECT DISTINCT c_custkey FROM customer WHERE c_custkey IS NOT NULL) c
JOIN orders o ON o.o_custkey = c.c_custkey
JOIN lineitem l ON l.l_orderkey = o.o_orderkey
JOIN part p ON p.p_partkey = l.l_partkey
"""


def neighbor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers each customer buys from (a customer follows the suppliers of its line items),
    with the supplier's profile."""
    edges = load(spark, data_dir, "orders").join(
        load(spark, data_dir, "lineitem"), F.col("o_orderkey") == F.col("l_orderkey")).select(
        F.col("o_custkey").alias("src"), F.col("l_suppkey").alias("dst"))
    return catalog.neighbor_profiles(load(spark, data_dir, "customer"), "c_custkey", edges,
                                     load(spark, data_dir, "supplier"), "s_suppkey", "following")


NEIGHBOR_PROFILES_SQL = """
SELECT DISTINCT c.c_custkey AS account, s.s_suppkey AS neighbor, s.s_name, s.s_nationkey, s.s_acctbal
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
JOIN lineitem l ON l.l_orderkey = o.o_orderkey JOIN supplier s ON s.s_suppkey = l.l_suppkey
WHERE c.c_custkey IS NOT NULL
"""


def keyword_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 priciest parts whose name holds each part-type word."""
    part = load(spark, data_dir, "part")
    keywords = part.select(F.col("p_type").alias("keyword"))
    return catalog.keyword_profiles(keywords, "keyword", part, "p_partkey", "p_name",
                                    "p_retailprice", 20)


KEYWORD_PROFILES_SQL = """
WITH words AS (SELECT DISTINCT lower(trim(p_type)) AS w FROM part WHERE trim(p_type) <> ''),
tokens AS (SELECT DISTINCT p.*, t.w FROM part p,
           unnest(regexp_split_to_array(lower(p.p_name), '[^\\p{L}\\p{N}]+')) AS t(w)),
ranked AS (SELECT t.*, row_number() OVER (PARTITION BY t.w ORDER BY p_retailprice DESC NULLS LAST, p_partkey) AS rank
           FROM tokens t JOIN words USING (w))
SELECT p_partkey, p_name, p_brand, p_type, p_size, p_retailprice, w AS search_keywords, rank
FROM ranked WHERE rank <= 20
"""


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open order, the finished order of the same priority nearest in date (within
    two years), else the most valuable finished order of that priority."""
    orders = load(spark, data_dir, "orders")
    found, _ = catalog.best_match(
        orders.where(F.col("o_orderstatus") == "O"), "o_orderpriority",
        orders.where(F.col("o_orderstatus") == "F"), "o_orderpriority", "o_orderkey",
        "o_totalprice", "o_orderdate", "o_orderdate")
    return found


BEST_MATCH_SQL = """
WITH q AS (SELECT * FROM orders WHERE o_orderstatus = 'O' AND o_orderpriority IS NOT NULL),
c AS (SELECT o_orderkey, o_orderpriority, o_totalprice, CAST(o_orderdate AS DATE) AS d
      FROM orders WHERE o_orderstatus = 'F' AND o_orderpriority IS NOT NULL),
pop AS (SELECT o_orderpriority, o_orderkey AS id FROM (
          SELECT *, row_number() OVER (PARTITION BY o_orderpriority
                                       ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS rn FROM c)
        WHERE rn = 1),
near AS (SELECT qk, ck FROM (
          SELECT q.o_orderkey AS qk, c.o_orderkey AS ck,
                 row_number() OVER (PARTITION BY q.o_orderkey
                   ORDER BY abs(date_diff('day', c.d, CAST(q.o_orderdate AS DATE))), c.d,
                            c.o_totalprice DESC NULLS LAST, c.o_orderkey) AS rn
          FROM q JOIN c ON c.o_orderpriority = q.o_orderpriority
           AND abs(date_diff('day', c.d, CAST(q.o_orderdate AS DATE))) <= 730)
         WHERE rn = 1)
SELECT q.*, coalesce(near.ck, pop.id) AS match_id, q.o_orderpriority AS title_queried
FROM q LEFT JOIN near ON near.qk = q.o_orderkey
LEFT JOIN pop ON pop.o_orderpriority = q.o_orderpriority
WHERE coalesce(near.ck, pop.id) IS NOT NULL
"""
