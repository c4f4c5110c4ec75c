"""XML corpora: splitting zip archives of concatenated documents, and structuring documents.

Bulk XML feeds often ship as one zip per week holding a single text file in which many XML
documents follow each other, each with its own prolog and DOCTYPE. ``split_xml_archives``
turns such archives into one row per document; ``xml_records`` parses a document column into
nested records with Spark's own XML parser.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skerry.session import ship_library

ARCHIVE_SCHEMA = "xml string, year int, filename string, root string, error string"

_ROOT = re.compile(r"<!DOCTYPE\s+([^\s>\[]+)|<([A-Za-z_][^\s/>]*)")


def split_concatenated(text: str) -> Iterator[tuple[str, str | None]]:
    """The documents of a text in which each starts with its XML declaration, with their roots.

    A document counts as whole if it ends with the closing tag of its root, which the document type
    or else the first element names. The root of any other is None.
    """
    for part in text.split("<?xml ")[1:]:
        root = _ROOT.search(part)
        name = root and (root[1] or root[2])
        yield f"<?xml {part}", name if name and part.rstrip().endswith(f"</{name}>") else None


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, year, content in zip(pdf["path"], pdf["year"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    texts = [archive.read(n).decode("utf-8", errors="replace")
                             for n in sorted(archive.namelist()) if n.endswith(".xml")]
            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError) as error:
                out.append((None, year, name, None, f"damaged archive: {error}"))
                continue
            out.extend((doc, year, name, root, None if root else "the document has no end")
                       for text in texts for doc, root in split_concatenated(text))
        yield pd.DataFrame(out, columns=["xml", "year", "filename", "root", "error"])


def read_archives(files: DataFrame) -> DataFrame:
    """Every document in zip archives given as (path, year, content).

    Returns xml, year, filename, root (the document's outer tag) and error. Documents without an end keep
    their text and say so in ``error``, and a damaged archive has one row with its error, so nothing is lost
    unreported. Each archive is one unit of work.
    """
    ship_library(files.sparkSession)
    return files.select("path", F.col("year").cast("int").alias("year"), "content").mapInPandas(
        _split_batches, ARCHIVE_SCHEMA)


def split_xml_archives(spark: SparkSession, path: str,
                       years: Sequence[int] | None = None) -> DataFrame:
    """One row ``(xml, year, filename)`` per whole document in the zip archives under ``path``.

    Archives sit in ``year=YYYY`` folders; choosing ``years`` prunes the other folders before
    any file is opened. An archive must stay below Spark's 2 GB limit for one binary file.
    :func:`read_archives` also reports what is damaged.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("basePath", path).load(path))
    if years:
        files = files.where(F.col("year").isin([int(y) for y in years]))
    return read_archives(files).where("error IS NULL").select("xml", "year", "filename")


XML_OPTIONS = {"attributePrefix": "", "valueTag": "text"}


def infer_xml_schema(df: DataFrame, col: str, row_tag: str) -> StructType:
    """The schema of the whole corpus in ``col``, with every leaf kept as a string.

    Inference runs over all documents as a distributed job and merges their shapes, so a child
    that repeats in any document is an array in every record.
    """
    texts = df.select(col).where(F.col(col).isNotNull()).rdd.map(lambda r: r[0])
    reader = df.sparkSession.read.options(rowTag=row_tag, inferSchema="false",
                                          mode="DROPMALFORMED", **XML_OPTIONS)
    return StructType([f for f in reader.xml(texts).schema.fields if f.name != "_corrupt_record"])


def xml_records(df: DataFrame, col: str, row_tag: str, schema: StructType | None = None,
                out: str = "record") -> DataFrame:
    """Parse the XML documents in ``col`` into a nested ``out`` column.

    Attributes become fields named as the attribute, element text becomes ``text`` (or the
    value itself for a text-only element), and repeated children become arrays. Without a
    ``schema`` it is inferred from the whole corpus first. A document that does not parse
    gives a record of nulls; damaged documents do not shape the inferred schema.
    """
    if schema is None:
        schema = infer_xml_schema(df, col, row_tag)
    return df.withColumn(out, F.from_xml(F.col(col), schema, {**XML_OPTIONS, "mode": "PERMISSIVE"}))
