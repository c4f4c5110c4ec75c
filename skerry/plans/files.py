"""Jobs that turn binary files, as they lie in storage, into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.session import write_table
from skerry.sources import spss, statfiles, xml
from skerry.tables import load


def _files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return load(spark, data_dir, "raw_files").where(F.col("format") == kind)


def ingest_sav(spark: SparkSession, data_dir: str) -> DataFrame:
    """All survey files as one table with labels; their codebook is written beside it."""
    files = _files(spark, data_dir, "sav")
    write_table(spss.sav_codebook(files), "survey_codebook")
    return spss.read_sav(files, labels=True)


def ingest_sas(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data sets of site readings as one table."""
    return statfiles.read_sas(_files(spark, data_dir, "sas7bdat"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of all archives, each archive opened once."""
    year = F.regexp_extract("path", r"(?:^|/)(\d{4})/", 1)
    archives = _files(spark, data_dir, "xml_zip").withColumn("year", F.when(year != "", year))
    return write_table(xml.read_archives(archives), "archive_documents")


def ingest_xml_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whole document in the archives; damaged ones are written to a table of rejects."""
    found = _documents(spark, data_dir)
    write_table(found.where("error IS NOT NULL"), "archive_rejects")
    return found.where("error IS NULL").select("xml", "year", "filename")


def xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as nested records, with one column for each kind of document."""
    found = _documents(spark, data_dir).where("error IS NULL")
    for root in [r.root for r in found.select("root").distinct().orderBy("root").collect()]:
        found = found.withColumn("__one", F.when(F.col("root") == root, F.col("xml")))
        found = xml.xml_records(found, "__one", root, out=root).drop("__one")
    return found.drop("xml", "root", "error")
