"""Storage and lineage reports over a workbench's file listing and flow graph.

All of these are plans and summaries; nothing is deleted. Each is a handful of aggregations
over a listing table and scales with the number of files or edges.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MB = 1048576.0


def size_label(bytes_col: Column) -> Column:
    """Bytes as a base-1024 label truncated to an integer: '1023 b', '1 Kb', '3 Mb', '2 Gb'.

    Null is 'N/A'.
    """
    b = bytes_col.cast("long")
    return (F.when(b.isNull(), F.lit("N/A"))
            .when(b < 1024, F.concat(b.cast("string"), F.lit(" b")))
            .when(b < 1024 ** 2, F.concat(F.floor(b / 1024).cast("string"), F.lit(" Kb")))
            .when(b < 1024 ** 3, F.concat(F.floor(b / 1024 ** 2).cast("string"), F.lit(" Mb")))
            .otherwise(F.concat(F.floor(b / 1024 ** 3).cast("string"), F.lit(" Gb"))))


def _mb(c: Column) -> Column:
    return (c / F.lit(MB)).cast("double")


def storage_summary(files: DataFrame, granularity: str = "project") -> DataFrame:
    """Total, session and split megabytes per project (or per project and analysis).

    Projects whose total is 0 are omitted at project level.
    """
    keys = ["project"] if granularity == "project" else ["project", "analysis"]
    out = files.groupBy(*keys).agg(
        _mb(F.sum("bytes")).alias("total_mb"),
        _mb(F.coalesce(F.sum(F.when(F.col("kind") == "session", F.col("bytes"))), F.lit(0))).alias("sessions_mb"),
        _mb(F.coalesce(F.sum(F.when(F.col("kind") == "split", F.col("bytes"))), F.lit(0))).alias("splits_mb"))
    if granularity == "project":
        out = out.where(F.col("total_mb") != 0)
    return out


def storage_details(files: DataFrame) -> DataFrame:
    """Bytes of saved-model files per model, with analysis and project subtotals.

    One rollup: levels 'model' (project, analysis, model), 'analysis' (model null) and
    'project' (analysis and model null), each with a readable size label.
    """
    versions = files.where(F.col("kind") == "version")
    rolled = versions.rollup("project", "analysis", "model").agg(
        F.sum("bytes").alias("bytes"), F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, "model").when(F.col("__gid") == 1, "analysis")
             .when(F.col("__gid") == 3, "project"))
    return (rolled.where(F.col("__gid") != 7)
            .select(level.alias("level"), "project", "analysis", "model",
                    F.col("bytes").cast("long").alias("bytes"),
                    size_label(F.col("bytes")).alias("size_label")))


def version_usage(files: DataFrame) -> DataFrame:
    """Per saved model: total MB of its versions, number of versions and split MB of its analyses."""
    versions = files.where(F.col("kind") == "version")
    per_model = versions.groupBy("project", "model").agg(
        _mb(F.sum("bytes")).alias("total_mb"),
        F.count_distinct("version").alias("n_versions"))
    model_analyses = versions.select("project", "model", "analysis").distinct()
    split_bytes = (files.where(F.col("kind") == "split")
                   .groupBy("project", "analysis").agg(F.sum("bytes").alias("__sb")))
    splits = (model_analyses.join(split_bytes, ["project", "analysis"], "left")
              .groupBy("project", "model").agg(_mb(F.coalesce(F.sum("__sb"), F.lit(0))).alias("splits_mb")))
    splits = splits.select(F.col("project").alias("__p"), F.col("model").alias("__m"), "splits_mb")
    joined = per_model.join(splits, (F.col("project") == F.col("__p"))
                            & F.col("model").eqNullSafe(F.col("__m")), "left")
    return joined.select(
        "project", "model", "total_mb", F.coalesce("splits_mb", F.lit(0.0)).alias("splits_mb"),
        F.col("n_versions").cast("long").alias("n_versions"))


def _in_scope(df: DataFrame, scope: tuple[str, Iterable[str]] | None) -> DataFrame:
    """Scope is ('include' | 'exclude', projects)."""
    if scope is None:
        return df
    mode, projects = scope
    cond = F.col("project").isin(list(projects))
    return df.where(cond if mode == "include" else ~cond)


def split_retention(files: DataFrame, as_of: datetime, age_days: int = 15,
                    orphans_only: bool = False, scope=None) -> DataFrame:
    """Plan per analysis split: 'delete' if never used by a session, 'truncate' if last used
    before ``as_of - age_days`` (unless ``orphans_only``), else 'keep'.

    Sessions naming a split that no longer exists are ignored.
    """
    files = _in_scope(files, scope)
    cutoff = as_of - timedelta(days=age_days)
    keys = ["project", "analysis", "split_id"]
    splits = files.where(F.col("kind") == "split").groupBy(*keys).agg(
        F.sum("bytes").alias("bytes"))
    used = files.where(F.col("kind") == "session").groupBy(*keys).agg(
        F.max("mtime").alias("last_used"))
    plan = splits.join(used, keys, "left")
    action = F.when(F.col("last_used").isNull(), F.lit("delete"))
    if not orphans_only:
        action = action.when(F.col("last_used") < F.lit(cutoff), F.lit("truncate"))
    action = action.otherwise(F.lit("keep"))
    return plan.select(*keys, "last_used", action.alias("action"),
                       F.col("bytes").cast("long").alias("bytes"))


def split_retention_totals(plan: DataFrame) -> DataFrame:
    """Bytes per action per analysis, per project and overall (a rollup of the plan)."""
    return (plan.rollup("project", "analysis", "action")
            .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_splits"),
                 F.grouping_id().alias("level"))
            .withColumn("size_label", size_label(F.col("bytes"))))


def version_retention(files: DataFrame, as_of: datetime, age_days: int = 15, scope=None) -> DataFrame:
    """Per saved-model version: newest file time, total bytes and whether it has expired
    (newest time before ``as_of - age_days``)."""
    files = _in_scope(files, scope)
    cutoff = as_of - timedelta(days=age_days)
    return (files.where(F.col("kind") == "version")
            .groupBy("project", "model", "version")
            .agg(F.max("mtime").alias("last_mtime"), F.sum("bytes").alias("bytes"))
            .select("project", "model", "version", "last_mtime",
                    F.col("bytes").cast("long").alias("bytes"),
                    (F.col("last_mtime") < F.lit(cutoff)).alias("expired")))


def version_retention_totals(plan: DataFrame) -> DataFrame:
    """Reclaimable bytes (expired versions) per model and the grand total."""
    expired = plan.where(F.col("expired"))
    return (expired.rollup("project", "model")
            .agg(F.sum("bytes").alias("reclaimable_bytes"), F.count(F.lit(1)).alias("n_versions"),
                 F.grouping_id().alias("level"))
            .withColumn("size_label", size_label(F.col("reclaimable_bytes"))))


def _dataset_roles(edges: DataFrame) -> DataFrame:
    return edges.groupBy("project", "dataset").agg(
        F.bool_or(F.col("role") == "input").alias("consumed"),
        F.bool_or(F.col("role") == "output").alias("produced"),
        F.bool_or(F.col("shared")).alias("shared"),
        F.bool_or(F.col("partitioned")).alias("partitioned"))


def classify_lineage(edges: DataFrame, keep_partitioned: bool = False, keep_shared: bool = True,
                     exclude: Iterable[str] = ()) -> DataFrame:
    """Tag each dataset of a flow and decide KEEP or CLEAR.

    Tags, in order, joined by ', ': EXCLUDED, STANDALONE, INPUT, OUTPUT, INTERMEDIATE, SHARED,
    PARTITIONED. EXCLUDED, STANDALONE, INPUT and OUTPUT mean KEEP; SHARED and PARTITIONED mean
    KEEP when their flag is set; anything else is CLEAR.
    """
    exclude = list(exclude)
    roles = _dataset_roles(edges)
    c, p = F.coalesce(F.col("consumed"), F.lit(False)), F.coalesce(F.col("produced"), F.lit(False))
    excluded = F.col("dataset").isin(exclude) if exclude else F.lit(False)
    sh, pa = F.coalesce(F.col("shared"), F.lit(False)), F.coalesce(F.col("partitioned"), F.lit(False))
    tags = F.concat_ws(", ", F.when(excluded, "EXCLUDED"), F.when(~c & ~p, "STANDALONE"),
                       F.when(c & ~p, "INPUT"), F.when(p & ~c, "OUTPUT"),
                       F.when(c & p, "INTERMEDIATE"), F.when(sh, "SHARED"),
                       F.when(pa, "PARTITIONED"))
    keep = excluded | (~c & ~p) | (c & ~p) | (p & ~c)
    keep = keep | (sh & F.lit(keep_shared)) | (pa & F.lit(keep_partitioned))
    return roles.select("project", "dataset", tags.alias("tags"),
                        F.when(keep, "KEEP").otherwise("CLEAR").alias("decision"))


def lineage_endpoints(edges: DataFrame) -> DataFrame:
    """Sources (consumed, never produced), sinks (produced, never consumed) and standalone
    datasets (neither) of each flow; intermediate datasets are absent."""
    roles = _dataset_roles(edges)
    c, p = F.col("consumed"), F.col("produced")
    kind = (F.when(c & ~p, "source").when(p & ~c, "sink").when(~c & ~p, "standalone"))
    return roles.select("project", "dataset", kind.alias("kind")).where(F.col("kind").isNotNull())
