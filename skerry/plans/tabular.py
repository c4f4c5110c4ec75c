"""Everyday table jobs: sorting, previews, stacking, batching, point cleaning, codebooks and
catalog selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import coverage, relational as rel
from skerry.tables import load

# Reference result of sort_dataset (row order is part of the result).
SORT_DATASET_SQL = """
SELECT * FROM contacts
ORDER BY postal ASC NULLS LAST, contact_id
"""

# Reference result of preview_rows.
PREVIEW_ROWS_SQL = """
SELECT hit_id, ts, url FROM weblog ORDER BY ts, hit_id, received_at LIMIT 1000
"""

# Reference result of stack_batches.
STACK_BATCHES_SQL = """
SELECT hit_id AS id, country, ts, NULL::VARCHAR AS email FROM weblog
UNION ALL
SELECT contact_id AS id, country, NULL::TIMESTAMP AS ts, email FROM contacts
"""

# Reference result of batch_by_group.
BATCH_BY_GROUP_SQL = """
SELECT contact_id, country,
       CAST((row_number() OVER w - 1) // 50 AS INTEGER) AS batch_no,
       CAST((row_number() OVER w - 1) % 50 AS INTEGER) AS pos
FROM contacts
WINDOW w AS (PARTITION BY country ORDER BY contact_id)
"""

# Reference result of clean_points.
CLEAN_POINTS_SQL = """
SELECT contact_id, lat, lon FROM contacts
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
"""

# Reference result of apply_codebook.
APPLY_CODEBOOK_SQL = """
SELECT obs_id,
       CASE segment WHEN 'north' THEN 'N' WHEN 'south' THEN 'S' ELSE segment END AS "Region",
       label
FROM observations
"""

# Codebook of the observations table: column -> (column label, {code: value label}).
OBSERVATION_CODEBOOK = {
    "segment": ("Region", {"north": "N", "south": "S"}),
    "label": ("", {}),
}


def sort_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts sorted by postal code (byte order, missing last), ties by contact id."""
    return rel.sort_dataset(load(spark, data_dir, "contacts"), "postal", tiebreak=["contact_id"])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` web hits in event-time order (ties by hit id, then landing time)."""
    hits = load(spark, data_dir, "weblog")
    return rel.preview(hits, n, order=["ts", "hit_id", "received_at"]).select("hit_id", "ts", "url")


def stack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web hits and contacts stacked into one table aligned by column name."""
    hits = load(spark, data_dir, "weblog").select(F.col("hit_id").alias("id"), "country", "ts")
    contacts = load(spark, data_dir, "contacts").select(
        F.col("contact_id").alias("id"), "country", "email")
    return rel.stack_batches(hits, contacts)


def batch_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts packed into request batches of 50, each batch holding one country."""
    contacts = load(spark, data_dir, "contacts").select("contact_id", "country")
    return rel.batch_by_group(contacts, "country", ["contact_id"], size=50).select(
        "contact_id", "country", "batch_no", "pos")


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with usable coordinates: both present and not (0, 0)."""
    contacts = load(spark, data_dir, "contacts").select("contact_id", "lat", "lon")
    return rel.clean_points(contacts, "lat", "lon")


def apply_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with segment codes replaced by labels and the column renamed to its label."""
    obs = load(spark, data_dir, "observations").select("obs_id", "segment", "label")
    return rel.apply_codebook(obs, OBSERVATION_CODEBOOK)


# Reference result of select_collections.
SELECT_COLLECTIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM part WHERE p_brand = 'Brand#2'
  UNION ALL
  SELECT * FROM part WHERE regexp_matches(p_name, 'red|BOLT', 'i'))
"""


def select_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of one brand together with the parts whose name mentions red or bolt, any case."""
    return coverage.select_collections(load(spark, data_dir, "part"), "Brand#2", "red|BOLT",
                  id_col="p_brand", description_col="p_name")
