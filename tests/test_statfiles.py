"""SAS transport files: a file written by the test is read back exactly, schemas are united."""

import os
import struct
import tempfile

import pandas as pd

from skerry.sources.statfiles import ingest_sas


def _xport(columns, rows):
    # A minimal SAS transport (version 5) writer for made-up test data; numbers here are
    # small integers, whose IBM double form is exact.
    def header(kind, tail="0" * 30):
        return f"HEADER RECORD*******{kind:<8}HEADER RECORD!!!!!!!{tail}".ljust(80).encode()

    def ibm(x):
        if x is None:
            return b"." + b"\x00" * 7
        if x == 0:
            return b"\x00" * 8
        e, m = 64, abs(x)
        while m >= 1:
            m /= 16
            e += 1
        return bytes([(0x80 if x < 0 else 0) | e]) + int(m * 2 ** 56).to_bytes(7, "big")

    stamp = "01JAN25:00:00:00"
    out = [header("LIBRARY"), f"SAS     SAS     SASLIB  9.4     {'':8}{'':24}{stamp}".encode(),
           stamp.ljust(80).encode(), header("MEMBER", "000000000000000001600000000140"),
           header("DSCRPTR"), f"SAS     {'T':<8}SASDATA 9.4     {'':8}{'':24}{stamp}".encode(),
           f"{stamp}{'':64}".encode(), header("NAMESTR", f"000000{len(columns):04d}" + "0" * 20)]
    names, pos = b"", 0
    for i, (name, kind, n) in enumerate(columns):
        names += struct.pack(">hhhh8s40s8shhh2s8shhi52s", 1 if kind == "num" else 2, 0, n, i + 1,
                             name.encode().ljust(8), b" " * 40, b" " * 8, 0, 0, 0, b"\0\0",
                             b" " * 8, 0, 0, pos, b"\0" * 52)
        pos += n
    out += [names + b" " * (-len(names) % 80), header("OBS")]
    body = b"".join(ibm(v) if k == "num" else v.encode().ljust(n) for r in rows
                    for v, (_, k, n) in zip(r, columns))
    return b"".join(out) + body + b" " * (-len(body) % 80)


def test_ingest_sas_unites_files(spark):
    d = tempfile.mkdtemp(prefix="skerry-sas-")
    with open(os.path.join(d, "a.xpt"), "wb") as fh:
        fh.write(_xport([("id", "num", 8), ("name", "char", 6)], [(1, "ann"), (2, "bo"), (None, "cy")]))
    with open(os.path.join(d, "b.xpt"), "wb") as fh:
        fh.write(_xport([("id", "num", 8), ("score", "num", 8)], [(3, -16), (4, 0)]))
    out = ingest_sas(spark, d, format="xport", chunksize=2)
    assert out.columns == ["id", "name", "score", "source_file"]
    rows = sorted(((r.id if r.id == r.id else None), r.name, r.score) for r in out.collect()
                  if r.id is not None)
    assert rows == [(1.0, "ann", None), (2.0, "bo", None), (3.0, None, -16.0), (4.0, None, 0.0)]
    assert out.count() == 5


def test_ingest_sav_skips_files_that_are_not_system_files(spark):
    d = tempfile.mkdtemp(prefix="skerry-sav-")
    with open(os.path.join(d, "broken.sav"), "wb") as fh:
        fh.write(b"not a system file at all")  # made-up damaged file
    from skerry.sources.spss import ingest_sav
    out = ingest_sav(spark, d)
    assert out.columns == ["source_file"] and out.count() == 0


def _zsav(big_endian):
    # The compressed made-up file again, with its bytecode stream in one zlib block.
    import zlib
    e = ">" if big_endian else "<"
    plain = _sav(big_endian, True)
    head = bytearray(plain[:-48])  # the bytecode body is the last 48 bytes
    head[72:76] = struct.pack(e + "i", 2)
    block = zlib.compress(plain[-48:])
    zheader_ofs = len(head)
    block_ofs = zheader_ofs + 24
    trailer_ofs = block_ofs + len(block)
    zheader = struct.pack(e + "3q", zheader_ofs, trailer_ofs, 48)
    trailer = struct.pack(e + "qqii", -100, 0, 0x3FF000, 1) + struct.pack(
        e + "qqii", zheader_ofs, block_ofs, 48, len(block))
    return bytes(head) + zheader + block + trailer


def _sav(big_endian, compressed):
    # A minimal made-up SPSS system file: a numeric, a 10-character string, three cases.
    e = ">" if big_endian else "<"
    head = (b"$FL2" + b"made for a test".ljust(60) + struct.pack(e + "5i", 2, 3, int(compressed), 0, 3)
            + struct.pack(e + "d", 100.0) + b"01 Jan 25" + b"00:00:00" + b" " * 64 + b"\0\0\0")
    rec = struct.pack(e + "6i", 2, 0, 0, 0, (5 << 16) | (8 << 8), 0) + b"N       "
    rec += struct.pack(e + "6i", 2, 10, 0, 0, (1 << 16) | (10 << 8), 0) + b"TXT     "
    rec += struct.pack(e + "6i", 2, -1, 0, 0, 0, 0) + b" " * 8
    names = b"N=number_of_things"
    rec += struct.pack(e + "4i", 7, 13, 1, len(names)) + names + struct.pack(e + "2i", 999, 0)
    cases = [(1.5, b"first text"), (None, b"x"), (7.0, b"")]
    if not compressed:
        body = b"".join(struct.pack(e + "d", -1.7976931348623157e308 if n is None else n)
                        + t.ljust(16) for n, t in cases)
    else:
        # Codes: 253 raw element follows, 255 system-missing, 107 the number 7, 254 eight blanks.
        codes = [253, 253, 253, 255, 253, 254, 107, 254]
        raws = [struct.pack(e + "d", 1.5), b"first te", b"xt      ", b"x       "]
        body = bytes(codes) + b"".join(raws) + bytes([254, 252] + [0] * 6)
    return head + rec + body


def test_ingest_sav_byte_orders_and_compression(spark):
    from skerry.sources.spss import ingest_sav
    d = tempfile.mkdtemp(prefix="skerry-sav-")
    for i, (big, comp) in enumerate([(False, False), (True, False), (False, True), (True, True)]):
        with open(os.path.join(d, f"f{i}.sav"), "wb") as fh:
            fh.write(_sav(big, comp))
    out = ingest_sav(spark, d)
    assert out.columns == ["number_of_things", "TXT", "source_file"]
    by_file = {}
    for r in out.collect():
        by_file.setdefault(r.source_file.rsplit("/", 1)[1], []).append((r.number_of_things, r.TXT))
    for rows in by_file.values():
        assert sorted(rows, key=str) == sorted([(1.5, "first text"), (None, "x"), (7.0, "")], key=str)
    assert len(by_file) == 4
    with open(os.path.join(d, "z.sav"), "wb") as fh:
        fh.write(_zsav(True))
    z = [(r.number_of_things, r.TXT) for r in ingest_sav(spark, os.path.join(d, "z.sav"), pattern=None).collect()]
    assert sorted(z, key=str) == sorted([(1.5, "first text"), (None, "x"), (7.0, "")], key=str)
