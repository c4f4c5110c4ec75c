"""Language, scoring, toxicity and token operators on small made-up texts, odd rows included."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from skerry.llm import languages, maxent, simhash, tokens, toxicity
from skerry.llm.shared import slices

ODD = "doc_id long, text string, lang string, source string, score string"
EN, DE = "the cat and the other thing with that", "der hund und die katze mit einem ding"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, "x") for i, t, lang in rows], ODD)


def test_languages(spark):
    docs = _docs(spark, [(1, EN, "en"), (2, DE, "de"), (3, None, "en"), (4, "", None), (5, "12 !?", None),
                         (6, "that other cat " * 3000, None), (None, "die katze", None), (2, DE, "de")])
    profiles = languages.learn_profiles(docs)
    got = [(r.doc_id, r.language.lang) for r in languages.add_language(docs, profiles).collect()]
    assert Counter(got) == Counter([(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und"),
                                    (6, "en"), (None, "de")])
    kept = languages.keep_identified(docs, profiles)
    assert kept.columns == docs.columns and kept.count() == 5
    assert languages.learn_profiles(docs.limit(0)) == {}
    assert languages.keep_identified(docs, {}).count() == 0


def test_many_long_texts_need_little_memory_to_tell_languages():
    tracemalloc.start()
    for _, texts in slices([EN * 250] * 400, languages.SLICE):
        assert len(languages.gram_hashes(texts)) == len(texts)
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_grams_lie_within_words():
    grams, = languages.gram_hashes(["Ab, a"])
    same, = languages.gram_hashes([" ab--A "])
    assert sorted(grams) == sorted(same)
    # a b a; " a" ab "b " " a" "a "; " ab" "ab " " a "; " ab "
    assert len(grams) == 3 + 5 + 3 + 1


def test_scores_add_up_and_learn(spark):
    text = "one two three four " * 30
    docs = _docs(spark, [(i, text, None) for i in range(40)] + [(90, None, None), (None, "one", None)])
    model, counts = maxent.train(docs)
    assert model.tokens == 40 * 121 + 3
    odd = _docs(spark, [(1, text, None), (1, text, None), (2, None, None), (3, "Unseen", None),
                        (None, "one", None)])
    rows = sorted(maxent.score_texts(odd, model, counts).collect(), key=str)
    assert len(rows) == 5
    size = model.tokens + 0.1 * (model.distinct + 1)
    known = {r["word"]: r["n"] for r in counts.collect()}
    for r in rows:
        words = {1: text, 2: "", 3: "unseen", None: "one"}[r.doc_id].encode().split() + [b"\n"]
        want = sum(np.log10((known.get(w, 0) + 0.1) / size) for w in words)
        assert r.n_tokens == len(words) and r.base_score == pytest.approx(want)
        assert r.n_known == sum(w in known for w in words)
        assert r.doc_id != 1 or r.score > r.base_score + 10
    empty = docs.limit(0)
    model, counts = maxent.train(empty)
    assert maxent.score_texts(odd, model, counts).count() == 5
    assert maxent.score_texts(empty, model, counts).count() == 0


def test_toxicity_from_positive_and_unlabelled_rows(spark):
    rng = np.random.default_rng(1)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(20)]
    rows = []
    for i in range(600):  # made-up insults in every fifth text
        words = list(rng.choice(plain, 30)) + (["badword"] if i % 5 == 0 else [])
        rows.append((i, " ".join(words), None))
    docs = _docs(spark, rows + [(None, None, None), (700, "", None)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(301, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i in range(600) if i % 5} | {None, 700}
    untaught = toxicity.train(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, untaught).count() == 602


def test_toxicity_of_a_rare_language(spark, monkeypatch):
    rng = np.random.default_rng(2)
    common, rare = ([f"{k}{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(20)] for k in "wz")
    rows = []
    for i in range(6000):  # made-up insults in every fifth text; one text in 50 is in the rare language
        words, insult, n = (rare, "rareinsult", i // 50) if i % 50 == 0 else (common, "badword", i)
        rows.append((i, " ".join([*rng.choice(words, 30), *[insult] * (n % 5 == 0)]), None))
    docs = _docs(spark, rows)
    toxic = {i for i, text, _ in rows if "rareinsult" in text or "badword" in text}
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(3000)], "doc_id long, toxic int")
    for driver_bytes in (toxicity.DRIVER_BYTES, 0):  # learned on the driver, then on the executors
        monkeypatch.setattr(toxicity, "DRIVER_BYTES", driver_bytes)
        kept = toxicity.drop_toxic(docs, toxicity.train(docs, labels))
        assert {r.doc_id for r in kept.collect()} == set(range(6000)) - toxic


def test_every_group_keeps_a_row(spark):
    a, b, c = ("".join(f"{k}{i} " for i in range(80)) for k in "abc")
    keep = lambda rows: sorted(((r.doc_id, r.text) for r in simhash.keep_one_per_group(_docs(
        spark, [(i, t, None) for i, t in rows])).collect()), key=str)
    assert keep([(None, a), (None, b), (None, b)]) == [(None, a), (None, b)]  # without ids
    assert keep([(1, a), (1, b), (1, c), (1, c)]) == [(1, a), (1, b), (1, c)]  # under one id
    assert keep([(None, a), (3, a + "end"), (2, a), (5, None), (None, "")]) == [(2, a), (5, None)]


def _greedy(pieces, data):
    at = count = 0
    while at < len(data):
        at += max(n for n in range(1, len(data) - at + 1) if data[at:at + n] in pieces)
        count += 1
    return count


def test_token_counts_equal_greedy_matching():
    own = [bytes([b]) for b in range(256)] + [b"ab", b"abcd", b"bcx", b"cab", b" ab", b"aaaa", b"aa"]
    matcher, rng = tokens.Matcher(own), np.random.default_rng(2)
    for _ in range(500):
        part = "".join(rng.choice(list("aabcdx"), rng.integers(0, 12)))
        assert matcher.count(part) == _greedy(set(own), part.encode())
    pieces = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    matcher = tokens.Matcher(pieces)
    for part in (" international", " Straßenbahn", "ñandú", "x" * 300):
        assert matcher.count(part) == _greedy(set(pieces), part.encode())
    assert matcher.length(None) == matcher.length("") == 0
    with pytest.raises(ValueError):
        tokens.Matcher([b"a"])


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = list(rng.choice([f"w{i}" for i in range(500)], 200))
    rows = [(50, None, None), (51, " ", None), (52, "a b", None), (53, "A  b", None), (54, "a b c d e", None)]
    for i in range(40):
        words = list(base)
        words[i % 200] = f"new{i}"
        rows.append((i, " ".join(words), None))
    rows += [(7, rows[12][1], None), (None, rows[12][1], None)]
    docs = _docs(spark, rows)
    got = simhash.near_duplicates(docs).collect()
    prints = [(i, simhash.fingerprint(t)) for i, t, _ in rows]
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter(
        (i, f"{p % (1 << 64):016x}") for i, p in prints)
    part = {p: p for _, p in prints}
    for _ in part:
        for a in part:
            for b in part:
                if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                    part[a] = part[b] = min(part[a], part[b])
    least = {}
    for i, p in prints:
        if i is not None:
            least[part[p]] = min(i, least.get(part[p], i))
    print_of = {f"{p % (1 << 64):016x}": p for _, p in prints}
    assert all(r.component_id == least[part[print_of[r.fingerprint]]] for r in got)
    kept = simhash.keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))
    assert kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
