"""Spreadsheet layouts against a plain-Python reading of the same made-up sheets."""

import json

from skerry.sources.grids import read_grids, slug, unique_slugs

SHEETS = {
    "s1": [["Name", "Città", "", "a", "a_1", "a", "A very long header name that goes on"],
           ["x", "y", "z", "1", "2", "3", "4"],
           ["short"],
           ["p", "q", "r", "s", "t", "u", "v", "beyond the header"]],
    "s2": [["id", "Name"], ["7", "seven"], [], ["9"]],
}


def _rows(spark):
    data = [(s, i, cells) for s, rows in SHEETS.items() for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, "sheet string, row_no int, cells array<string>")


def test_slugs():
    assert slug("Full   Name") == "Full_Name"
    assert slug("Città") == "Citta"
    assert slug("") == "none" and slug(None) == "none" and slug("???") == "none"
    assert slug("Postal (zip)") == "Postal_zip"
    assert slug("A very long header name that goes on") == "A_very_long_header_name_that_goes_on"
    assert unique_slugs(["a", "a_1", "a", "a"]) == ["a", "a_1", "a_2", "a_3"]
    assert unique_slugs(["E-mail", "e mail", "Sheet"]) == ["E_mail", "e_mail_1", "Sheet_1"]


def test_names_that_differ_in_case_share_a_column(spark, tmp_path):
    data = [("a", 0, ["Id", "E mail"]), ("a", 1, ["1", "x"]), ("b", 0, ["e mail", "id", "ID"]),
            ("b", 1, ["y", "2", "3"])]
    out = read_grids(spark.createDataFrame(data, "sheet string, row_no int, cells array<string>"))
    out.write.parquet(str(tmp_path / "grid"))
    got = {r["sheet"]: (r["Id"], r["e_mail"], r["ID_1"])
           for r in spark.read.parquet(str(tmp_path / "grid")).collect()}
    assert got == {"a": ("1", "x", None), "b": ("2", "y", "3")}


def test_first_row_header(spark):
    out = read_grids(_rows(spark), "first-row-header")
    got = {(r["sheet"], r["row_no"]): {k: v for k, v in r.asDict().items()
                                      if k not in ("sheet", "row_no") and v is not None}
           for r in out.collect()}
    want = {}
    for sheet, rows in SHEETS.items():
        names = unique_slugs(rows[0])
        for i, cells in enumerate(rows[1:], start=1):
            want[(sheet, i)] = dict(zip(names, cells))
    assert got == want
    assert out.columns[:3] == ["sheet", "row_no", "Name"]


def test_no_header_and_json(spark):
    out = read_grids(_rows(spark), "no-header")
    assert out.columns == ["sheet", "row_no"] + [str(i) for i in range(1, 8)]
    got = {(r["sheet"], r["row_no"]): [r[str(i)] for i in range(1, 8)] for r in out.collect()}
    for sheet, rows in SHEETS.items():
        width = len(rows[0])
        for i, cells in enumerate(rows):
            padded = (cells[:width] + [None] * 7)[:7]
            assert got[(sheet, i)] == padded
    js = {(r.sheet, r.row_no): json.loads(r.json)
          for r in read_grids(_rows(spark), "json").collect()}
    assert js == {(s, i): c for s, rows in SHEETS.items() for i, c in enumerate(rows)}
