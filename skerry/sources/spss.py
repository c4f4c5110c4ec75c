"""SPSS system files as one typed table, with their labels.

Files come as rows of (path, content), so they are spread over tasks and each task decodes its own. A first
pass reads only their dictionaries, to settle one schema for all of them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DayTimeIntervalType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampType)

from skerry.session import ship_library

# SPSS system files. A file is a dictionary of variable records followed by the cases, each case
# a run of 8-byte elements: one per numeric variable, ceil(width / 8) per string variable. The
# byte order is found from the layout code; cases may be bytecode-compressed.
_SYSMIS = -np.finfo(np.float64).max
# Print-format codes by what they show. The values are seconds, those of days and times since 1582-10-14.
_KINDS = {"time": {22}, "duration": {21, 25}, "day": {20, 23, 24, 26, 27, 28, 29, 30, 38, 39}}
_SAV_EPOCH = np.datetime64("1582-10-14T00:00:00")


class SavDictionary:
    """The variables, encoding and data layout of one SPSS system file."""

    def __init__(self, content: bytes):
        if content[:4] not in (b"$FL2", b"$FL3"):
            raise ValueError("not an SPSS system file")
        self.e = "<" if struct.unpack("<i", content[64:68])[0] in (2, 3) else ">"
        self.compression = self._i32(content, 72)
        self.ncases = self._i32(content, 80)
        self.bias = struct.unpack(self.e + "d", content[84:92])[0]
        self.encoding = "latin-1"
        self.variables: list[dict] = []
        long_names: dict[str, bytes] = {}
        widths: dict[str, int] = {}
        labels: list[tuple[list[tuple[bytes, bytes]], tuple[int, ...]]] = []
        slots: list[dict] = []  # value labels name a variable by its first 8-byte element
        pos = 176
        while True:
            rec = self._i32(content, pos)
            pos += 4
            if rec == 2:
                vtype, has_label, n_missing, print_fmt, _ = struct.unpack(self.e + "5i", content[pos:pos + 20])
                name = content[pos + 20:pos + 28]
                pos += 28
                label = b""
                if has_label:
                    size = self._i32(content, pos)
                    label = content[pos + 4:pos + 4 + size]
                    pos += 4 + (size + 3) // 4 * 4
                missing = [content[pos + 8 * i:pos + 8 * i + 8] for i in range(abs(n_missing))]
                pos += abs(n_missing) * 8
                if vtype == -1:
                    self.variables[-1]["elements"] += 1
                else:
                    # A negative count means a range and perhaps one more code.
                    span, codes = (missing[:2], missing[2:]) if n_missing < 0 else ([], missing)
                    self.variables.append({
                        "short": name.rstrip().decode("latin-1"), "width": vtype, "elements": 1, "parts": [vtype],
                        "format": (print_fmt >> 16) & 0xFF, "label": label, "span": span, "codes": codes, "labels": []})
                slots.append(self.variables[-1])
            elif rec == 3:
                count = self._i32(content, pos)
                pos += 4
                named = []
                for _ in range(count):
                    size = content[pos + 8]
                    named.append((content[pos:pos + 8], content[pos + 9:pos + 9 + size]))
                    pos += 8 + (size + 1 + 7) // 8 * 8
                pos += 4  # the record of the variables that have these labels must follow
                count = self._i32(content, pos)
                labels.append((named, struct.unpack(f"{self.e}{count}i", content[pos + 4:pos + 4 + 4 * count])))
                pos += 4 + 4 * count
            elif rec == 6:
                pos += 4 + 80 * self._i32(content, pos)
            elif rec == 7:
                subtype, size, count = struct.unpack(self.e + "3i", content[pos:pos + 12])
                data = content[pos + 12:pos + 12 + size * count]
                pos += 12 + size * count
                if subtype == 20:
                    self.encoding = data.decode("ascii", "replace").strip() or self.encoding
                elif subtype == 13:
                    for pair in data.split(b"\t"):
                        if b"=" in pair:
                            short, long = pair.split(b"=", 1)
                            long_names[short.strip().decode("latin-1")] = long
                elif subtype == 14:
                    for pair in data.replace(b"\0", b"").split(b"\t"):
                        if b"=" in pair:
                            short, width = pair.split(b"=", 1)
                            widths[short.strip().decode("latin-1")] = int(width)
            elif rec == 999:
                pos += 4
                break
            else:
                raise ValueError(f"unknown record type {rec}")
        self.data_start = pos
        for named, places in labels:
            for place in places:
                slots[place - 1]["labels"] = named
        self._join_segments(widths)
        for v in self.variables:
            v["name"] = self._text(long_names.get(v["short"], v["short"].encode("latin-1")))
            v["label"] = self._text(v["label"])
            v["kind"] = "string" if v["width"] else next((k for k, f in _KINDS.items() if v["format"] in f), "number")
            v["labels"] = {self._code(v, code): self._text(label) for code, label in v["labels"]}
            v["codes"] = [self._code(v, code) for code in v["codes"]]
            v["span"] = [self._code(v, code) for code in v["span"]]

    def _join_segments(self, widths: dict[str, int]) -> None:
        """Texts of over 255 bytes lie in several variables; the file lists the first one and the width."""
        joined, rest = [], iter(self.variables)
        for v in rest:
            if (width := widths.get(v["short"], 0)) > 255:
                v["width"] = width
                for _ in range((width + 251) // 252 - 1):
                    part = next(rest)
                    v["parts"].append(part["width"])
                    v["elements"] += part["elements"]
            joined.append(v)
        self.variables = joined

    def _text(self, raw: bytes) -> str:
        return raw.decode(self.encoding, "replace").rstrip(" ")

    def _code(self, v: dict, raw: bytes) -> float | str:
        return self._text(raw) if v["width"] else struct.unpack(self.e + "d", raw)[0]

    def is_missing(self, v: dict, value: float | str) -> bool:
        """Whether the file declares ``value`` of ``v`` to mean that there is no answer."""
        return value in v["codes"] or bool(v["span"]) and v["span"][0] <= value <= v["span"][1]

    def _i32(self, content: bytes, pos: int) -> int:
        return struct.unpack(self.e + "i", content[pos:pos + 4])[0]

    def _elements(self, content: bytes) -> Iterator[object]:
        """The case elements in order: floats (None for system-missing) or raw 8-byte chunks."""
        num = struct.Struct(self.e + "d")
        pos, end = self.data_start, len(content)
        if self.compression == 0:
            while pos + 8 <= end:
                yield content[pos:pos + 8]
                pos += 8
            return
        if self.compression == 2:
            content, pos = self._inflate(content), 0
            end = len(content)
        elif self.compression != 1:
            raise ValueError(f"unknown compression {self.compression}")
        while pos + 8 <= end:
            codes = content[pos:pos + 8]
            pos += 8
            for c in codes:
                if c == 0:
                    continue
                if c == 252:
                    return
                if c == 253:
                    yield content[pos:pos + 8]
                    pos += 8
                elif c == 254:
                    yield b" " * 8
                elif c == 255:
                    yield None
                else:
                    yield num.pack(c - self.bias)

    def _inflate(self, content: bytes) -> bytes:
        """The bytecode stream of a zlib-compressed file: its blocks, listed in the trailer
        that the header after the dictionary points to, inflated one after another."""
        _, trailer_ofs, _ = struct.unpack(self.e + "3q", content[self.data_start:self.data_start + 24])
        n_blocks = struct.unpack(self.e + "i", content[trailer_ofs + 20:trailer_ofs + 24])[0]
        out = []
        for b in range(n_blocks):
            at = trailer_ofs + 24 + 24 * b
            _, comp_ofs, _, comp_size = struct.unpack(self.e + "qqii", content[at:at + 24])
            out.append(zlib.decompress(content[comp_ofs:comp_ofs + comp_size]))
        return b"".join(out)

    def cases(self, content: bytes) -> Iterator[list]:
        """Decoded cases: text, or a number with seconds for days, times and durations, or None."""
        num = struct.Struct(self.e + "d")
        stream = self._elements(content)
        while True:
            case = []
            try:
                for v in self.variables:
                    chunks = [next(stream) for _ in range(v["elements"])]
                    if v["width"]:
                        value = self._string(v, b"".join(c if c is not None else b" " * 8 for c in chunks))
                    else:
                        value = None if chunks[0] is None else num.unpack(chunks[0])[0]
                        value = None if value == _SYSMIS else value
                    case.append(value)
            except StopIteration:
                return
            yield case

    def _string(self, v: dict, raw: bytes) -> str:
        parts, at = [], 0
        for width in v["parts"]:  # each segment is filled up to whole elements
            parts.append(raw[at:at + width])
            at += (width + 7) // 8 * 8
        return self._text(b"".join(parts)[:v["width"]])


def _dictionaries(files: pd.DataFrame) -> Iterator[tuple[str, bytes, SavDictionary | str]]:
    """Each file with its dictionary, or with the reason why it has none."""
    for path, content in zip(files["path"], files["content"], strict=True):
        try:
            yield path, content, SavDictionary(content)
        except (ValueError, TypeError, IndexError, LookupError, struct.error) as error:
            yield path, content, str(error) or type(error).__name__


def _codebook(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        rows = []
        for path, _, found in _dictionaries(files):
            if isinstance(found, str):
                rows.append((path, None, None, None, None, None, None, None, found))
                continue
            for pos, v in enumerate(found.variables):
                known = dict.fromkeys([*v["labels"], *v["codes"]])
                for value in known or [None]:
                    code = None if value is None else f"{value:g}" if isinstance(value, float) else value
                    rows.append((path, pos, v["name"], v["kind"], v["label"] or None, code, v["labels"].get(value),
                                 value is not None and found.is_missing(v, value), None))
        yield pd.DataFrame(rows, columns=_CODEBOOK.names)


_CODEBOOK = StructType([StructField(n, t) for n, t in {
    "path": StringType(), "pos": IntegerType(), "name": StringType(), "kind": StringType(), "label": StringType(),
    "value": StringType(), "value_label": StringType(), "missing": BooleanType(), "error": StringType()}.items()])


def sav_codebook(files: DataFrame) -> DataFrame:
    """The dictionaries of SPSS system files (path, content): one row per variable and labelled value.

    ``label`` describes the variable, ``value_label`` the value; ``missing`` marks values that the file
    declares to mean no answer. A variable without such values has one row. A file that can't be read has
    one row with its ``error``.
    """
    ship_library(files.sparkSession)
    return files.select("path", "content").mapInPandas(_codebook, _CODEBOOK)


_TYPES = {"number": DoubleType(), "time": TimestampType(), "day": DateType(), "duration": DayTimeIntervalType(),
          "string": StringType()}


def _typed(values: pd.Series, kind: str, wanted: str) -> pd.Series:
    if wanted == "number":
        return values.astype("float64")
    if kind in ("time", "day", "duration"):
        seconds = values.astype("float64").to_numpy()
        length = np.where(np.isnan(seconds), 0, np.round(seconds * 1e6)).astype("timedelta64[us]")
        length[np.isnan(seconds)] = np.timedelta64("NaT")
        found = length if kind == "duration" else _SAV_EPOCH + length
        values = pd.Series(found.astype("datetime64[D]").astype(object) if kind == "day" else found, values.index)
    return values if kind == wanted else values.map(lambda v: None if pd.isna(v) else str(v)).astype(object)


def read_sav(files: DataFrame, labels: bool = False, rows_at_once: int = 10_000) -> DataFrame:
    """One table of many SPSS system files, given as (path, content).

    Numbers are doubles; days, times and durations have their own types; texts are whole, however
    many segments they lie in. Missing numbers and declared missing codes are null. Variables are
    told apart by their long names without regard to case; one whose kind differs between files becomes text. With
    ``labels``, each variable with labelled values gets one more column, its name with ``_label``, which
    also keeps the labels of missing codes. ``source_file`` names each row's file. Files that can't be
    read give no rows; :func:`sav_codebook` lists them.
    """
    book = sav_codebook(files).where("error IS NULL")
    found = book.groupBy(F.lower("name").alias("key")).agg(
        F.min(F.struct("path", "pos", "name")).alias("first"), F.collect_set("kind").alias("kinds"),
        F.count("value_label").alias("labelled")).orderBy("first").collect()
    wanted = [(r["key"], r["first"]["name"], r["kinds"][0] if len(r["kinds"]) == 1 else "string",
               labels and r["labelled"] > 0) for r in found]
    schema = StructType()
    for _, name, kind, labelled in wanted:
        schema.add(name, _TYPES[kind])
        if labelled:
            schema.add(f"{name}_label", StringType())
    schema.add("source_file", StringType())

    def frame(cases: list, dictionary: SavDictionary, path: str) -> pd.DataFrame:
        own = {v["name"].lower(): (i, v) for i, v in enumerate(dictionary.variables)}
        columns = []
        for key, _, kind, labelled in wanted:
            i, v = own.get(key, (None, None))
            values = pd.Series([None] * len(cases) if v is None else [c[i] for c in cases], dtype=object)
            answers = values if v is None or not (v["codes"] or v["span"]) else values.map(
                lambda x, v=v: None if x is None or dictionary.is_missing(v, x) else x)
            columns.append(_typed(answers, v["kind"] if v else kind, kind))
            if labelled:
                columns.append(values.map(v["labels"].get if v else lambda _: None).astype(object))
        out = pd.concat([*columns, pd.Series([path] * len(cases), dtype=object)], axis=1)
        out.columns = schema.names
        return out

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, dictionary in _dictionaries(batch):
                if not isinstance(dictionary, str):
                    cases = dictionary.cases(content)
                    while part := list(islice(cases, rows_at_once)):
                        yield frame(part, dictionary, path)

    return files.select("path", "content").mapInPandas(rows, schema)


def ingest_sav(spark: SparkSession, path: str, labels: bool = False, pattern: str | None = "*.sav") -> DataFrame:
    """One table of all SPSS system files under ``path``; see :func:`read_sav`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return read_sav(reader.load(path), labels)
