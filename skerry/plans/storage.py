"""Storage and lineage reports over the workbench listing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import governance as gov
from skerry.session import write_table
from skerry.tables import load

AS_OF = datetime(2025, 3, 31, 0, 0, 0)

# Reference result of storage_summary.
STORAGE_SUMMARY_SQL = """
SELECT project, sum(bytes) / 1048576.0 AS total_mb,
       coalesce(sum(bytes) FILTER (WHERE kind = 'session'), 0) / 1048576.0 AS sessions_mb,
       coalesce(sum(bytes) FILTER (WHERE kind = 'split'), 0) / 1048576.0 AS splits_mb
FROM model_files GROUP BY project HAVING sum(bytes) <> 0
"""

_SIZE_LABEL_SQL = """CASE WHEN bytes < 1024 THEN bytes::VARCHAR || ' b'
            WHEN bytes < 1048576 THEN (bytes // 1024)::VARCHAR || ' Kb'
            WHEN bytes < 1073741824 THEN (bytes // 1048576)::VARCHAR || ' Mb'
            ELSE (bytes // 1073741824)::VARCHAR || ' Gb' END"""

# Reference result of storage_details.
STORAGE_DETAILS_SQL = f"""
WITH v AS (SELECT * FROM model_files WHERE kind = 'version'),
r AS (
  SELECT 'model' AS level, project, analysis, model, sum(bytes) AS bytes FROM v GROUP BY ALL
  UNION ALL
  SELECT 'analysis', project, analysis, NULL, sum(bytes) FROM v GROUP BY project, analysis
  UNION ALL
  SELECT 'project', project, NULL, NULL, sum(bytes) FROM v GROUP BY project)
SELECT level, project, analysis, model, bytes::BIGINT AS bytes, {_SIZE_LABEL_SQL} AS size_label FROM r
"""

# Reference result of version_usage.
VERSION_USAGE_SQL = """
WITH v AS (SELECT * FROM model_files WHERE kind = 'version'),
m AS (SELECT project, model, sum(bytes) / 1048576.0 AS total_mb,
             count(DISTINCT version) AS n_versions FROM v GROUP BY project, model),
s AS (SELECT project, analysis, sum(bytes) AS b FROM model_files WHERE kind = 'split'
      GROUP BY project, analysis),
ma AS (SELECT DISTINCT project, model, analysis FROM v),
ms AS (SELECT ma.project, ma.model, coalesce(sum(s.b), 0) / 1048576.0 AS splits_mb
       FROM ma LEFT JOIN s ON ma.project = s.project AND ma.analysis = s.analysis
       GROUP BY ma.project, ma.model)
SELECT m.project, m.model, m.total_mb, ms.splits_mb, m.n_versions
FROM m JOIN ms ON m.project = ms.project AND m.model IS NOT DISTINCT FROM ms.model
"""

# Reference result of split_retention.
SPLIT_RETENTION_SQL = """
WITH sp AS (SELECT project, analysis, split_id, sum(bytes) AS bytes FROM model_files
            WHERE kind = 'split' GROUP BY ALL),
se AS (SELECT project, analysis, split_id, max(mtime) AS last_used FROM model_files
       WHERE kind = 'session' GROUP BY ALL)
SELECT sp.project, sp.analysis, sp.split_id, se.last_used,
       CASE WHEN se.last_used IS NULL THEN 'delete'
            WHEN se.last_used < TIMESTAMP '2025-03-16 00:00:00' THEN 'truncate'
            ELSE 'keep' END AS action,
       sp.bytes::BIGINT AS bytes
FROM sp LEFT JOIN se ON sp.project = se.project AND sp.analysis = se.analysis
                     AND sp.split_id = se.split_id
"""

# Reference result of version_retention.
VERSION_RETENTION_SQL = """
SELECT project, model, version, max(mtime) AS last_mtime, sum(bytes)::BIGINT AS bytes,
       max(mtime) < TIMESTAMP '2025-03-16 00:00:00' AS expired
FROM model_files WHERE kind = 'version' GROUP BY project, model, version
"""

# Reference result of classify_lineage.
CLASSIFY_LINEAGE_SQL = """
WITH d AS (
  SELECT project, dataset, bool_or(role = 'input') AS c, bool_or(role = 'output') AS p,
         bool_or(shared) AS sh, bool_or(partitioned) AS pa
  FROM flow_edges GROUP BY project, dataset)
SELECT project, dataset,
       concat_ws(', ',
         CASE WHEN NOT c AND NOT p THEN 'STANDALONE' END,
         CASE WHEN c AND NOT p THEN 'INPUT' END,
         CASE WHEN p AND NOT c THEN 'OUTPUT' END,
         CASE WHEN c AND p THEN 'INTERMEDIATE' END,
         CASE WHEN sh THEN 'SHARED' END,
         CASE WHEN pa THEN 'PARTITIONED' END) AS tags,
       CASE WHEN NOT (c AND p) OR sh THEN 'KEEP' ELSE 'CLEAR' END AS decision
FROM d
"""

# Reference result of lineage_endpoints.
LINEAGE_ENDPOINTS_SQL = """
WITH d AS (
  SELECT project, dataset, bool_or(role = 'input') AS c, bool_or(role = 'output') AS p
  FROM flow_edges GROUP BY project, dataset)
SELECT project, dataset,
       CASE WHEN c AND NOT p THEN 'source' WHEN p AND NOT c THEN 'sink' ELSE 'standalone' END AS kind
FROM d WHERE NOT (c AND p)
"""


def storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Megabytes used per project: total, by sessions and by splits."""
    return gov.storage_summary(load(spark, data_dir, "model_files"))


def storage_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved-model bytes per model with analysis and project subtotals and size labels."""
    return gov.storage_details(load(spark, data_dir, "model_files"))


def version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: megabytes, split megabytes of its analyses and number of versions."""
    return gov.version_usage(load(spark, data_dir, "model_files"))


def split_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete / truncate / keep plan for analysis splits; totals are written beside it."""
    plan = write_table(gov.split_retention(load(spark, data_dir, "model_files"), AS_OF, 15),
                       "split_retention")
    write_table(gov.split_retention_totals(plan), "split_retention_totals")
    return plan


def version_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry plan for saved-model versions; reclaimable totals are written beside it."""
    plan = write_table(gov.version_retention(load(spark, data_dir, "model_files"), AS_OF, 15),
                       "version_retention")
    write_table(gov.version_retention_totals(plan), "version_retention_totals")
    return plan


def classify_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every flow dataset by its place in the lineage and decide keep or clear."""
    return gov.classify_lineage(load(spark, data_dir, "flow_edges"),
                                keep_partitioned=False, keep_shared=True)


def lineage_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources, sinks and standalone datasets of each flow."""
    return gov.lineage_endpoints(load(spark, data_dir, "flow_edges"))
