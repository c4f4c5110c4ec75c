"""Session helpers: building a session, locating the shared work folder, writing result tables.

Jobs that must leave a table behind write it under the work folder the cluster names in
``spark.checkpoint.dir`` (or an explicit ``skerry.output.dir``). Every write goes to a fresh
sub-folder, so a job never overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "skerry.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "skerry",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_library(spark)
    return spark


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make the Python package in ``package_dir`` importable in every executor's Python workers.

    The package is zipped once per Spark context and added with ``addPyFile``, the same way
    ``--py-files`` ships code to a cluster; the jobs' Python steps (pandas UDFs, ``mapInPandas``,
    ``applyInPandas``) then find it wherever the executors run.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    name = os.path.basename(os.path.abspath(package_dir).rstrip("/"))
    target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-code-"), f"{name}.zip")
    root = os.path.dirname(os.path.abspath(package_dir))
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors (see :func:`ship_package`)."""
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the context). Only a
    local-mode session without one gets a private temporary folder; a cluster session without
    the setting is an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="skerry-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tables"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path no earlier run has used, under the output root."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it read back.

    Reading the written table back cuts the lineage: later actions start from the files, and a
    lost executor costs a re-read instead of a recomputation of the whole job.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal small rows that each mean much work over all cores, by ``keys`` if given.

    Spark sizes tasks by bytes and would leave such rows to a few of them.
    """
    spark = df.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
