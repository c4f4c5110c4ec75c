"""Binary files read from a table: surveys with their labels, and archives of XML documents."""

import io
import struct
import zipfile

import pytest

from skerry.plans import files
from skerry.sources import spss, xml


@pytest.fixture(scope="module")
def raw(spark, sf_dir):
    return {r.path: r for r in spark.read.parquet(f"{sf_dir}/raw_files.parquet").collect()}


def test_surveys(spark, sf_dir, raw):
    out = files.ingest_sav(spark, sf_dir)
    assert dict(out.dtypes) == {
        "respondent_id": "double", "region": "double", "region_label": "string", "agrees": "string",
        "agrees_label": "string", "visited_at": "timestamp", "born_on": "date", "quarter": "date",
        "spent": "double", "remark": "string", "source_file": "string"}
    rows = out.collect()
    names = {1.0: "North", 2.0: "South", 3.0: "Île"}
    assert {(r.region, r.region_label) for r in rows} >= {*names.items(), (None, "No answer")}
    assert {r.agrees_label for r in rows if r.agrees == "y"} == {"Yes"}
    assert {(r.quarter.month, r.quarter.day) for r in rows if r.quarter} == {(1, 1), (4, 1), (7, 1), (10, 1)}
    assert all(1900 < r.born_on.year < 2020 for r in rows if r.born_on)
    long = [r for r in rows if len(r.remark.encode()) > 255]
    assert long and all("  " not in r.remark for r in long)
    count = sum(struct.unpack(("<" if f.content[64] in (2, 3) else ">") + "i", f.content[80:84])[0]
                for f in raw.values() if f.format == "sav")
    assert len(rows) == count


def test_codebook_names_values_and_damaged_files(spark, raw):
    sav = next(f for f in raw.values() if f.format == "sav")
    table = spark.createDataFrame([("a", sav.content), ("b", b"no survey"), ("c", sav.content[:400]), ("d", None)],
                                  "path string, content binary")  # two made-up damaged files
    book = spss.sav_codebook(table).collect()
    assert {r.path for r in book if r.error} == {"b", "c", "d"}
    region = {r.value: (r.value_label, r.missing) for r in book if r.name == "region"}
    assert region == {"1": ("North", False), "2": ("South", False), "3": ("Île", False), "9": ("No answer", True)}
    assert {r.label for r in book if r.name == "spent"} == {"Money spent"}
    assert {r.source_file for r in spss.read_sav(table).select("source_file").distinct().collect()} == {"a"}


def test_archives(spark, sf_dir, raw):
    found = files.ingest_xml_archives(spark, sf_dir)
    whole = set()
    for f in (f for f in raw.values() if f.format == "xml_zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(f.content))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            parts = archive.read(name).decode().split("<?xml ")[1:]
            whole |= {(f"<?xml {p}", int(f.path.split("/")[1]), f.path.rsplit("/", 1)[1]) for p in parts
                      if p.rstrip().endswith(("</award>", "</listing>"))}
    assert {tuple(r) for r in found.collect()} == whole
    records = files.xml_records(spark, sf_dir)
    assert records.columns == ["year", "filename", "award", "listing"]
    rows = records.collect()
    assert len(rows) == found.count() and all((r.award is None) != (r.listing is None) for r in rows)


def test_damaged_archives_are_reported(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("a.xml", '<?xml version="1.0"?><a>1</a>\n<?xml version="1.0"?><a>2')
    table = spark.createDataFrame([("x/ok.zip", 2020, buffer.getvalue()), ("x/cut.zip", None, buffer.getvalue()[:60])],
                                  "path string, year int, content binary")
    got = {(r.filename, r.root, r.error is None) for r in xml.read_archives(table).collect()}
    assert got == {("ok.zip", "a", True), ("ok.zip", None, False), ("cut.zip", None, False)}


def test_readings(spark, sf_dir, raw):
    import pandas as pd
    want = pd.concat([pd.read_sas(io.BytesIO(f.content), format="sas7bdat", encoding="latin-1")
                      for f in raw.values() if f.format == "sas7bdat"])
    out = files.ingest_sas(spark, sf_dir)
    assert dict(out.dtypes) == {"reading_id": "double", "site": "string", "level": "double", "remark": "string",
                                "source_file": "string"}
    known = lambda rows: sorted(tuple(None if pd.isna(v) else v for v in r) for r in rows)
    assert known(r[:4] for r in out.collect()) == known(want.itertuples(index=False))


def test_durations_and_missing_ranges():
    import pandas as pd
    times = spss._typed(pd.Series([90.5, None], dtype=object), "duration", "duration")
    assert times[0] == pd.Timedelta(seconds=90.5) and pd.isna(times[1])
    ranged = {"codes": [9.0], "span": [97.0, 99.0]}
    is_missing = lambda value: spss.SavDictionary.is_missing(None, ranged, value)
    assert [is_missing(v) for v in (9.0, 96.0, 97.0, 98.5, 99.0)] == [True, False, True, True, True]
