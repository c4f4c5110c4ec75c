"""Sparse-vector readers against a plain-Python model of the format, on small made-up lines."""

import os
import time

from skerry.sources import libsvm

from conftest import data_root

# Made-up lines covering the damaged forms: no label, bad tokens, repeated index, blanks.
LINES = [
    ("a.svm", 1, "+1 1:0.5 3:2 "),
    ("a.svm", 2, "-1 2:1.5 abc 4:1"),
    ("a.svm", 3, "1:3 2:4"),
    ("a.svm", 4, ""),
    ("a.svm", 5, "0 5:1 5:2 7:x1 8:1"),
    ("a.svm", 6, "2"),
    ("b.svm", 1, "  +1   9:1e-3\t3:"),
    ("b.svm", 2, "-1 0:4 6:1"),
]


def model(line):
    toks = line.split()
    if not toks or ":" in toks[0]:
        return None
    try:
        label = float(toks[0])
    except ValueError:
        return None
    feats, bad = {}, None
    for j, t in enumerate(toks[1:], start=1):
        k, _, v = t.partition(":")
        try:
            ok = k.isdigit() and int(k) > 0 and v != "" and float(v) is not None
        except ValueError:
            ok = False
        if not ok:
            bad = j
            break
        feats[int(k)] = float(v)
    return label, feats, bad


def test_map_and_rejects_match_model(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): (r.Label, dict(r.Features))
           for r in libsvm.read_libsvm_map(df).collect()}
    want = {}
    for f, n, line in LINES:
        m = model(line)
        if m:
            want[(f, n)] = (m[0], m[1])
    assert got == want
    rejects = {(r.file_name, r.line_no): (r.reason, r.token_pos, r.remainder)
               for r in libsvm.libsvm_rejects(df).collect()}
    assert rejects[("a.svm", 3)] == ("no label", None, "1:3 2:4")
    assert rejects[("a.svm", 4)] == ("no label", None, "")
    assert rejects[("a.svm", 2)] == ("bad token", 2, "abc 4:1")
    assert rejects[("a.svm", 5)] == ("bad token", 3, "7:x1 8:1")
    assert rejects[("b.svm", 1)] == ("bad token", 2, "3:")
    assert rejects[("b.svm", 2)] == ("bad token", 1, "0:4 6:1")
    assert len(rejects) == 6


def test_wide_columns_in_first_seen_order(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    wide = libsvm.read_libsvm_wide(df, max_features=3)
    assert wide.columns == ["file_name", "line_no", "Label", "1", "3", "2"]
    row = {(r.file_name, r.line_no): r for r in wide.collect()}
    assert row[("a.svm", 1)]["2"] is None          # absent feature is null, not 0
    assert row[("a.svm", 1)]["3"] == 2.0


def test_time_grows_no_faster_than_the_length_of_lines(spark):
    # One made-up line whose 12,000 indices fall and occur twice.
    line = "1 " + " ".join(f"{k}:{n}" for n in (1, 2) for k in range(12000, 0, -1))
    df = spark.createDataFrame([("a.svm", 1, line)], "file_name string, line_no int, line string")
    start = time.monotonic()
    assert libsvm.read_libsvm_map(df).first().Features == {k: 2.0 for k in range(1, 12001)}
    assert libsvm.read_libsvm_wide(df, max_features=2).columns[3:] == ["12000", "11999"]
    assert time.monotonic() - start < 20


def test_wide_matches_map_on_table(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.01", "svm_lines.parquet"))
    wide = libsvm.read_libsvm_wide(lines)
    mapped = {(r.file_name, r.line_no): dict(r.Features) for r in libsvm.read_libsvm_map(lines).collect()}
    cols = wide.columns[3:]
    assert len(cols) <= 2000
    for r in wide.limit(200).collect():
        feats = mapped[(r.file_name, r.line_no)]
        for c in cols:
            assert r[c] == feats.get(int(c))
