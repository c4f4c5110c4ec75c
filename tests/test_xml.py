"""XML archives and records: exact round trips of small documents written by the test."""

import io
import os
import tempfile
import zipfile

from skerry.sources.xml import split_concatenated, split_xml_archives, xml_records


def _doc(key, items, note=None):
    body = "".join(f'<item n="{i}"><v>{v}</v></item>\n' for i, v in items)
    if note is not None:
        body += f'<note lang="en">{note}</note>\n'
    return ('<?xml version="1.0"?>\n<!DOCTYPE rec SYSTEM "rec.dtd" [ ]>\n'
            f'<rec id="{key}">\n<name>n{key}</name>\n{body}</rec>\n')


DOCS = [_doc(1, [(1, "a"), (2, "b")], "hi"), _doc(2, [(1, "c")]), _doc(3, []),
        _doc(4, [(1, "x &amp; y")])]


def test_split_concatenated_keeps_whole_documents_only():
    text = "".join(DOCS) + '<?xml version="1.0"?>\n<!DOCTYPE rec SYSTEM "rec.dtd">\n<rec id="9">'
    found = list(split_concatenated(text))
    assert found[:-1] == [(d, "rec") for d in DOCS] and found[-1][1] is None


def test_archives_round_trip(spark):
    root = tempfile.mkdtemp(prefix="skerry-xml-")
    layout = {2001: {"a": DOCS[:2], "b": DOCS[2:3]}, 2002: {"c": DOCS[3:]}}
    for year, archives in layout.items():
        os.makedirs(f"{root}/year={year}")
        for name, docs in archives.items():
            buf = io.BytesIO()
            with zipfile.ZipFile(buf, "w") as z:
                z.writestr(name + ".xml", "".join(docs))
            with open(f"{root}/year={year}/{name}.zip", "wb") as fh:
                fh.write(buf.getvalue())
    with open(f"{root}/year=2002/broken.zip", "wb") as fh:
        fh.write(b"PK\x03\x04 not really an archive")
    got = sorted(tuple(r) for r in split_xml_archives(spark, root).collect())
    want = sorted([(d, 2001, "a.zip") for d in DOCS[:2]] + [(DOCS[2], 2001, "b.zip"),
                                                           (DOCS[3], 2002, "c.zip")])
    assert got == want
    only = split_xml_archives(spark, root, years=[2002]).collect()
    assert [(r.year, r.filename) for r in only] == [(2002, "c.zip")]


def test_xml_records_structure(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(DOCS)] + [(9, "<rec id='9'><name>")],
                               "k int, xml string")
    rows = {r.k: r.record for r in xml_records(df, "xml", "rec").collect()}
    assert rows[0]["id"] == "1" and rows[0]["name"] == "n1"
    assert [(i["n"], i["v"]) for i in rows[0]["item"]] == [("1", "a"), ("2", "b")]
    assert rows[0]["note"]["lang"] == "en" and rows[0]["note"]["text"] == "hi"
    assert [(i["n"], i["v"]) for i in rows[1]["item"]] == [("1", "c")]
    assert rows[1]["note"] is None
    assert rows[2]["item"] is None and rows[2]["id"] == "3"
    assert rows[3]["item"][0]["v"] == "x & y"
    assert rows[9] is None or rows[9]["name"] is None
