"""SAS files (transport files and data sets) as one table.

Files are read by the binary-file source, so they are spread over tasks; each task decodes its
files with pandas' SAS reader. A first, light pass reads only the variable lists of the files
to settle one schema for all of them: numeric variables become doubles, all others text, and a
variable missing from a file is null in that file's rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skerry.session import ship_library


# pandas decodes an all-zero transport number (a true 0) as 16 ** -65, the smallest exponent.
_DECODED_ZERO = 16.0 ** -65


def transport_rows(content: bytes, start: int, length: int) -> int:
    """Number of observations in a transport file whose records start at byte ``start``.

    The last 80-byte card is padded with blanks. Only the blanks after the last observation
    are padding: pandas also counts blank words inside the last records, and would drop
    observations whose text ends in blanks.
    """
    total = len(content) - start
    n = total // length
    while n > 0 and total - (n - 1) * length < 80 and \
            not content[start + (n - 1) * length:start + n * length].strip(b" "):
        n -= 1
    return n


def _open(content: bytes, fmt: str, encoding: str, chunksize: int):
    reader = pd.read_sas(io.BytesIO(content), format=fmt, encoding=encoding, chunksize=chunksize)
    if fmt == "xport":
        reader.nobs = transport_rows(content, reader.record_start, reader.record_length)
    return reader


def _variables(batches: Iterator[pd.DataFrame], fmt: str, encoding: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            reader = _open(content, fmt, encoding, 1)
            with reader:
                first = next(iter(reader), None)
            if first is None:
                continue
            for pos, (name, dtype) in enumerate(first.dtypes.items()):
                out.append((path, str(name), pos, bool(np.issubdtype(dtype, np.number))))
        yield pd.DataFrame(out, columns=["path", "name", "pos", "numeric"])


def _rows(batches: Iterator[pd.DataFrame], fmt: str, encoding: str, chunksize: int,
          schema: StructType) -> Iterator[pd.DataFrame]:
    names = [f.name for f in schema.fields if f.name != "source_file"]
    numeric = {f.name for f in schema.fields if isinstance(f.dataType, DoubleType)}
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            with _open(content, fmt, encoding, chunksize) as reader:
                for chunk in reader:
                    out = pd.DataFrame(index=chunk.index)
                    for name in names:
                        if name not in chunk.columns:
                            out[name] = None
                        elif name in numeric:
                            values = pd.to_numeric(chunk[name], errors="coerce").astype("float64")
                            out[name] = values.mask(values.abs() == _DECODED_ZERO, 0.0)
                        else:
                            col = chunk[name]
                            out[name] = col.where(col.notna(), None).map(
                                lambda v: v.decode(encoding) if isinstance(v, bytes) else (None if v is None else str(v)))
                    out["source_file"] = path
                    yield out


def read_sas(files: DataFrame, format: str = "sas7bdat", encoding: str = "latin_1",
             chunksize: int = 10000) -> DataFrame:
    """One table of many SAS files (``format`` ``sas7bdat`` or ``xport``), given as (path, content).

    Numeric variables are doubles (a variable numeric in one file and text in another is text),
    everything else is text; ``source_file`` names each row's file. Files are decoded in chunks
    of ``chunksize`` rows inside the tasks.
    """
    ship_library(files.sparkSession)
    files = files.select("path", "content")
    variables = files.mapInPandas(lambda it: _variables(it, format, encoding),
                                  "path string, name string, pos int, numeric boolean")
    summary = variables.groupBy("name").agg(
        F.min(F.struct(F.col("path"), F.col("pos"))).alias("first"),
        F.bool_and("numeric").alias("numeric")).collect()
    ordered = sorted(summary, key=lambda r: (r["first"]["path"], r["first"]["pos"]))
    schema = StructType([StructField(r["name"], DoubleType() if r["numeric"] else StringType())
                         for r in ordered] + [StructField("source_file", StringType())])
    size = int(chunksize)
    return files.mapInPandas(lambda it: _rows(it, format, encoding, size, schema), schema)


def ingest_sas(spark: SparkSession, path: str, format: str = "sas7bdat", encoding: str = "latin_1",
               chunksize: int = 10000, pattern: str | None = None) -> DataFrame:
    """One table of all SAS files under ``path``; see :func:`read_sas`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return read_sas(reader.load(path), format, encoding, chunksize)
