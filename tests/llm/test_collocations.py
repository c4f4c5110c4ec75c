"""Phrases counted by tries against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skerry.llm import collocations
from skerry.llm.collocations import Trie

ALPHABET = ["the", "The", "cat", "sat", "on", "a", "mat", "é", "É", "new", "york", "city", "x-1"]
GAPS = [" ", " ", " ", "  ", "\t", ". ", ",", "!", "\n", "\r\n", " "]


def _counts(rows):
    """Occurrences of all phrases of one to five words, by language."""
    found = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    found[lang or "und"][tuple(words[i:j])] += 1
    return found


def _strongest(rows, least, most):
    """The result by its definition: every pair of phrases is compared."""
    out = []
    for lang, f in _counts(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def _rows(n=400):
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(n):
        size = draw.integers(0, 40)
        text = "".join(w + g for w, g in zip(draw.choice(ALPHABET, size), draw.choice(GAPS, size), strict=True))
        text += " New York City. " * int(draw.integers(0, 3))
        rows.append((text, ["en", "de", None, "und", "x\ny"][draw.integers(0, 5)]))
    return [*rows, (None, "en"), ("", "fr"), (" .. \t", "fr"), ("w" * 5000 + " " + "w" * 5000, "en")]


@pytest.mark.parametrize("trie_bytes", [collocations.TRIE_BYTES, 300, 0])
def test_collocations_equal_their_definition(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)  # 300 and 0: some or all lengths by shuffle
    rows = _rows()
    docs = spark.createDataFrame([(t, lang, 1, "c") for t, lang in rows],
                                 "text string, lang string, n int, phrase string").repartition(5)
    got = collocations.collocations(docs, least=6, most=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _strongest(rows, 6, 50)


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("some words", "en"), (None, None)], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_tasks_hand_on_parts_of_their_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_HELD", 5)
    monkeypatch.setattr(collocations, "slices", lambda texts: ((i, [t or ""]) for i, t in enumerate(texts)))
    rows = _rows(60)
    found = Counter()
    import pandas as pd
    batches = [pd.DataFrame(rows[i:i + 20], columns=["text", "lang"]).fillna({"lang": "und"})
               for i in range(0, 60, 20)]
    for part in collocations._count_words(iter(batches)):
        found.update({(r.lang, r.phrase): r.n for r in part.itertuples()})
    want = {(lang, p[0]): n for lang, f in _counts(rows[:60]).items() for p, n in f.items() if len(p) == 1}
    assert {k: n for k, n in found.items() if k[1]} == want
    trie = Trie(*zip(*want, strict=True))
    pairs = Counter()
    for part in collocations._name_phrases(collocations._count_phrases(iter(batches), trie), trie):
        pairs.update({(r.lang, r.phrase): r.n for r in part.itertuples() if r.longer})
    assert pairs == {(lang, " ".join(p)): n for lang, f in _counts(rows[:60]).items()
                     for p, n in f.items() if len(p) == 2}


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    names = {"".join(draw.choice(list("abcdefghijklmnopqrstuvwxyzé"), draw.integers(1, 6))) for _ in range(6000)}
    inside, outside = sorted(names)[::2], sorted(names)[1::2]
    trie = Trie(["en"] * len(inside), inside)
    for words, there in ((inside, True), (outside, False)):
        text = np.frombuffer((" ".join(words) + " ").encode() + b"\xff", np.uint8)
        starts = np.append(0, np.flatnonzero(text == 32)[:-1] + 1)
        found = trie.find(text, starts, np.full(len(starts), trie.root("en")))
        assert [trie.phrases[i] for i in found] == words if there else (found == -1).all()
    assert trie.root("de") == -1


def test_document_collocations(spark, small_dir):
    got = collocations.document_collocations(spark, small_dir)
    docs = collocations.load(spark, small_dir, "documents").select("text", "lang").collect()
    assert sorted(map(tuple, got.collect())) == _strongest([tuple(d) for d in docs], 100, 2000)
