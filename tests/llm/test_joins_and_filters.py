"""Searches, filters, mixing and reply order on small made-up rows, odd rows included."""

from collections import Counter

import numpy as np
import pytest

from skerry.llm import leaks, mixture, quotes, urls, vectors


def test_leaks_equal_exact_containment(spark):
    rng = np.random.default_rng(4)
    word = lambda n: list(rng.choice([f"w{i}" for i in range(300)], n))
    items = [(i, " ".join(word(20))) for i in range(6)] + [(7, None), (8, ""), (None, "one two"), (0, "x y z v w")]
    docs = [(i, " ".join([*word(400), *items[i % 6][1].split()[:12 + i], *word(400)])) for i in range(12)]
    docs += [(90, None), (91, ""), (92, "One, two!"), (None, items[0][1]), (93, items[1][1].upper()), (93, items[1][1])]

    items += [(20 + n, " ".join(docs[n][1].split()[50:50 + n])) for n in range(1, 5)]  # short ones inside long texts

    def shingled(text, size):
        w = (text or "").lower().replace(",", "").replace("!", "").split()
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}

    want = set()
    for i, u in items:
        if size := min(5, len((u or "").split())):
            own = shingled(u, size)
            want |= {(d, i) for d, t in docs if d is not None and len(own & shingled(t, size)) >= 0.8 * len(own)}
    assert {i for _, i in want} >= {21, 22, 23, 24}
    D = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, containment string")
    B = spark.createDataFrame(items, "item_id long, text string")
    got = leaks.find_items(D, B).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    kept = leaks.drop_leaks(D, B)
    assert kept.columns == D.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(
        d for d, _ in docs if d not in {d for d, _ in want})
    assert leaks.find_items(D, B.limit(0)).count() == leaks.find_items(D.limit(0), B).count() == 0


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 10))
    rows = [(i, (base[i % 12] * (1 + i) + rng.normal(0, 0.12, 10) * (1 + i)).tolist(), i % 2) for i in range(60)]
    rows += [(60, rows[3][1], 1), (61, rows[3][1], 1), (61, rows[3][1], 1), (62, rows[3][1], None), (63, None, 1),
             (64, [0.0] * 10, 1), (65, [float("nan")] * 10, 1), (66, [None] * 10, 1), (67, [], 1), (68, [1.0, 2.0], 1),
             (None, rows[3][1], 1)]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    sound = [k for k, (i, v, lab) in enumerate(rows) if i is not None and lab is not None and v
             and None not in v and np.isfinite(v).all() and any(v)]
    part, links = {k: rows[k][0] for k in sound}, Counter()
    near = [(a, b) for a in sound for b in sound if a < b and rows[a][2] == rows[b][2]
            and len(rows[a][1]) == len(rows[b][1]) and np.dot(rows[a][1], rows[b][1]) >= 0.93 * np.linalg.norm(
                rows[a][1]) * np.linalg.norm(rows[b][1])]
    for a, b in near:
        links[a] += 1
        links[b] += 1
    for _ in sound:
        for a, b in near:
            part[a] = part[b] = min(part[a], part[b])
    want = Counter((rows[k][0], links[k], part.get(k, rows[k][0])) for k in range(len(rows)))
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == want


def test_urls(spark):
    listed = [f"site{i}.net/p{i}" for i in range(0, 3000, 7)]
    pages = [(i, f"HTTP://Site{i}.NET/p{i}?q#f") for i in range(3000)]
    pages += [(-1, None), (-2, "no scheme"), (-3, "http://a.example.org/en/1x"), (-4, "x://b.org"), (-5, "x://b.org/a://c")]
    rules = [urls.Rule("org/", "allow"), urls.Rule("example.org/en/1", "block")]
    P = spark.createDataFrame(pages, "page_id long, url string")
    L = spark.createDataFrame([(k,) for k in [*listed, "not-in-the-corpus", None]], "key string")
    got = {r.page_id: r for r in urls.judge_urls(P, L, rules).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == set(range(0, 3000, 7)) | {-3}
    assert (got[0].host, got[0].path) == ("site0.net", "/p0")
    assert (got[-1].host, got[-1].path, got[-2].host) == ("", "", "")
    assert (got[-3].rule, got[-4].rule, got[-5].rule) == ("example.org/en/1", None, "org/")
    none = urls.judge_urls(P, L.limit(0), ())
    assert none.where("verdict = 'allow' AND rule IS NULL").count() == len(pages)


def test_mixture_meets_its_targets(spark):
    rows = [(i, f"{'sun moon' if i % 3 else 'iron gold'} " * 20, "en" if i % 4 else "de", f"s{min(i % 10, 3)}")
            for i in range(3000)]
    rows += [(-1, None, None, None), (-2, "", "en", "s1"), (None, "one two", None, "s2")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, lang string, source string, topic string")
    drawn = mixture.sample_mixture(docs, {"lang": {"en": 1, "de": 1}, "source": {f"s{i}": 1 for i in range(4)}}, 0.3).toPandas()
    shares = drawn.groupby("source").n_tokens.sum() / drawn.n_tokens.sum()
    assert shares.to_dict() == pytest.approx({f"s{i}": 0.25 for i in range(4)}, abs=0.05)
    assert (drawn.lang == "de").mean() == pytest.approx(0.5, abs=0.06)
    assert drawn.n_tokens.sum() == pytest.approx(0.3 * 120_000, rel=0.1)
    assert mixture.sample_mixture(docs.limit(0)).count() == 0


def test_topics_learn_from_all_documents(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('sun moon w', id % 50) AS text")
    topics = mixture.learn_topics(mixture.count_words(docs))
    assert sum(topics.stages[-1].summary.clusterSizes) == 9000


def test_reply_order(spark):
    # Made-up messages that quote each other.
    said = {0: "Shall we meet?\nAt noon?", 1: "> Shall we  meet?\n> At noon?\nNo, at two.",
            2: "> > Shall we meet?\n> > At noon?\n> NO, at two.\n\nFine.", 3: "> Shall we meet?\n> At noon?\nYes!",
            4: "> Nobody said this.\nHm.", 5: None, 6: ""}
    rows = [(1, t, "user", x) for t, x in said.items()] + [(1, 0, "user", said[0]), (2, 1, "user", said[1]),
                                                          (None, None, None, "> Shall we meet?")]
    got = quotes.order_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.turn): (r.parent, r.thread, r.depth, r.position, r.text) for r in got.collect()}
    assert len(found) == got.count() == 9
    assert [found[1, t] for t in range(5)] == [
        (None, 0, 0, 0, said[0]), (0, 0, 1, 1, "No, at two."), (1, 0, 2, 3, "Fine."), (0, 0, 1, 2, "Yes!"),
        (None, 4, 0, 0, "Hm.")]
    assert found[2, 1][:2] == (None, 1) and found[1, 5][4] == "" and found[None, None][0] is None


def test_replies_that_quote_parts(spark):
    # Made-up messages that quote a line, a rewrapped paragraph or several parts of others.
    said = {0: "Hello all,\n\nthe boat leaves at nine\nfrom the old pier.\n\nWho brings food?",
            1: "Hello all,\nI am late.", 2: "> Who brings food?\nI do.",
            3: "> the boat leaves at\n> nine from the old pier.\nGood.",
            4: "> Hello all,\nHello!\n> from the old pier.\nWhich one?\n> Who brings food?\nNot me.",
            5: "> > Who brings food?\n> Which one?\nThe northern one.", 6: "> brings\nWhat?"}
    got = quotes.order_replies(spark.createDataFrame(
        [(1, t, "user", x) for t, x in said.items()], "conv_id long, turn long, role string, text string"))
    assert {r.turn: r.parent for r in got.collect()} == {0: None, 1: None, 2: 0, 3: 0, 4: 0, 5: 4, 6: None}
