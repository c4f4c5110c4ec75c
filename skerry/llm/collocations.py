"""Phrases whose words stand together more often than chance, by language.

A phrase can only be frequent if both phrases it holds without its last and without its first word are.
So lengths are counted one after the other. The phrases of a length that may be frequent are sent to all
tasks as a double-array trie over their bytes. There numpy moves the states of all word positions of a
few million characters forward at once, byte by byte, and counts the accepting states. Where two
neighbouring positions accept, a phrase of one more word may be frequent; these make the next
trie. Spark adds up the counts of the tasks.

A trie is limited in size. A length with more phrases than fit is counted by a shuffle instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.llm.shared import slices
from skerry.session import cut_lineage
from skerry.tables import load

LONGEST = 5
TRIE_BYTES = 32 << 20  # of phrases; the trie itself takes up to about ten times as much
_HELD = 1 << 19  # words or phrases that a task adds up before it hands them on
_ENDS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS,
                         b"abcdefghijklmnopqrstuvwxyz " + b"." * len(_ENDS))


def words(text: str) -> list[bytes]:
    """The words of ``text``, A-Z in lower case, with a full stop between and after its pieces."""
    return [*text.encode().translate(_CLEAN).replace(b".", b" . ").split(), b"."]


class Trie:
    """A double-array trie of phrases by language.

    The child of state s by byte b is the state ``base[s] + b``, if ``check`` names s as its parent.
    """

    def __init__(self, langs: Iterable[str], phrases: Iterable[str]) -> None:
        keys = sorted((f"{lang}\n{phrase} ".encode(), lang, phrase)
                      for lang, phrase in zip(langs, phrases, strict=True))
        self.langs = np.array([k[1] for k in keys], object)
        self.phrases = np.array([k[2] for k in keys], object)
        parent, byte, ends = _nodes([k[0] for k in keys])
        inner, first, count = np.unique(parent[1:], return_index=True, return_counts=True)
        base = np.zeros(len(parent), np.int64)
        base[inner] = _bases(byte, first + 1, count)
        slot = np.append(0, base[parent[1:]] + byte[1:])
        size = int(max(slot.max(), base.max())) + 257
        self.base, self.check, self.phrase = (np.full(size, v, np.int32) for v in (0, -1, -1))
        self.base[slot] = base
        self.check[slot[1:]] = slot[parent[1:]]
        self.phrase[slot[ends]] = np.arange(len(keys))

    def root(self, lang: str) -> int:
        """The state before the phrases of ``lang``, -1 if it has none."""
        state = 0
        for byte in f"{lang}\n".encode():
            after = self.base[state] + byte
            if self.check[after] != state:
                return -1
            state = int(after)
        return state

    def find(self, text: np.ndarray, starts: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The number of the phrase that begins at each of ``starts``, -1 for none.

        All phrases of the trie must have the same number of words, so that there is at most one.
        """
        found = np.full(len(starts), -1, np.int64)
        at = np.flatnonzero(roots >= 0)
        state, place = roots[at], starts[at]
        while len(at):
            after = self.base[state] + text[place]
            on = np.flatnonzero(self.check[after] == state)
            at, state, place = at[on], after[on], place[on] + 1
            ended = self.phrase[state]
            done = np.flatnonzero(ended >= 0)
            found[at[done]] = ended[done]
        return found


def _nodes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree of sorted ``keys``: parent and byte of each node, and the node where each key ends.

    Node 0 is the root. Nodes are numbered level by level, so children of a node lie side by side.
    """
    data = np.frombuffer(b"".join(keys), np.uint8)
    size = np.array([len(k) for k in keys], np.int64)
    start = np.cumsum(size) - size
    ends, node = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    parents, data_of, total, depth = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1, 0
    left = np.arange(len(keys))
    while len(left):
        byte, above = data[start[left] + depth].astype(np.int64), node[left]
        new = np.append(True, (byte[1:] != byte[:-1]) | (above[1:] != above[:-1]))
        parents.append(above[new])
        data_of.append(byte[new])
        node[left] = total + np.cumsum(new) - 1
        total += int(new.sum())
        depth += 1
        over = size[left] == depth
        ends[left[over]] = node[left[over]]
        left = left[~over]
    return np.concatenate(parents), np.concatenate(data_of), ends


def _bases(byte: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A place for the children of every inner node so that no two nodes share a slot.

    Nodes with many children take the first free place, one by one. The others then try random
    places all at once, and those that clash try again.
    """
    base = np.zeros(len(first), np.int64)
    order = np.argsort(-count, kind="stable")
    many = int((count >= 8).sum())
    free = np.ones(256 * (many + 2) + 3 * len(byte), bool)
    free[0] = False
    low = 0
    for i in order[:many]:
        children = byte[first[i]:first[i] + count[i]]
        while not len(fits := np.flatnonzero(free[np.arange(low, low + 64)[:, None] + children].all(axis=1))):
            low += 64
            if low + 512 > len(free):
                free = np.append(free, np.ones(len(free), bool))
        base[i] = low + fits[0]
        free[base[i] + children] = False
    draw, owner = np.random.default_rng(0), np.zeros(len(free), np.int64)
    left, room = order[many:], min(len(free) - 256, low + 3 * len(byte))
    while len(left):
        base[left] = draw.integers(0, room, len(left))
        node = np.repeat(left, count[left])
        begin = np.cumsum(count[left]) - count[left]
        child = first[node] + np.arange(len(node)) - np.repeat(begin, count[left])
        slots = base[node] + byte[child]
        owner[slots] = node
        alone = np.logical_and.reduceat(free[slots] & (owner[slots] == node), begin)
        free[slots[np.repeat(alone, count[left])]] = False
        left = left[~alone]
    return base


def _texts(batch: pd.DataFrame) -> Iterator[tuple[list[str], list[list[bytes]]]]:
    """Languages and words of the rows of ``batch``, a few million characters at a time."""
    for at, texts in slices(batch["text"]):
        yield batch["lang"].iloc[at:at + len(texts)].tolist(), [words(t) for t in texts]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and how often they occur; the total of a language stands with an empty word."""
    found: Counter = Counter()

    def handed_on() -> pd.DataFrame:
        rows = [(lang, word.decode(), n) for (lang, word), n in found.items()]
        found.clear()
        return pd.DataFrame(rows, columns=["lang", "phrase", "n"])

    for batch in batches:
        for langs, texts in _texts(batch):
            for lang in set(langs):
                part = Counter(w for of, text in zip(langs, texts, strict=True) if of == lang for w in text)
                del part[b"."]
                part[b""] = part.total()
                for word, n in part.items():
                    found[lang, word] += n
            if len(found) > _HELD:
                yield handed_on()
    yield handed_on()


def _count_phrases(batches: Iterator[pd.DataFrame], trie: Trie) -> Iterator[pd.DataFrame]:
    """How often the phrases of ``trie`` occur, and those of one more word that may be as frequent.

    A phrase is given by its number in the trie, less one and negative. A longer one is given by the
    phrases that it holds: the first in the upper, the second in the lower 32 bits.
    """
    total = np.zeros(len(trie.phrases), np.int64)
    codes, times = [], []

    def handed_on() -> pd.DataFrame:
        code, where = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_inverse=True)
        n = np.bincount(where, np.concatenate([np.zeros(0, np.int64), *times]), len(code)).astype(np.int64)
        codes.clear()
        times.clear()
        return pd.DataFrame({"code": code, "n": n})

    for batch in batches:
        for langs, texts in _texts(batch):
            text = np.frombuffer(b" ".join([w for t in texts for w in t]) + b" \xff", np.uint8)
            starts = np.append(0, np.flatnonzero(text == 32)[:-1] + 1)
            root = {lang: trie.root(lang) for lang in set(langs)}
            found = trie.find(text, starts, np.repeat([root[lang] for lang in langs], [len(t) for t in texts]))
            total += np.bincount(found[found >= 0], minlength=len(total))
            both = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
            code, n = np.unique(found[both] << 32 | found[both + 1], return_counts=True)
            codes.append(code)
            times.append(n)
            if sum(map(len, codes)) > 8 * _HELD:
                yield handed_on()
    yield handed_on()
    there = np.flatnonzero(total)
    yield pd.DataFrame({"code": -1 - there, "n": total[there]})


def _name_phrases(batches: Iterator[pd.DataFrame], trie: Trie) -> Iterator[pd.DataFrame]:
    """The phrases behind the numbers that :func:`_count_phrases` gives."""
    last = np.array([p.rpartition(" ")[2] for p in trie.phrases], object)
    for batch in batches:
        code = batch["code"].to_numpy()
        longer = code >= 0
        first = np.where(longer, code >> 32, -1 - code)
        phrase = trie.phrases[first]
        phrase[longer] += " " + last[code[longer] & 0xFFFFFFFF]
        yield pd.DataFrame({"lang": trie.langs[first], "phrase": phrase, "longer": longer, "n": batch["n"]})


def _count_by_shuffle(texts: DataFrame, size: int) -> DataFrame:
    """The phrases of ``size`` words in ``texts`` and how often they occur, by a shuffle of all of them."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t", "abcdefghijklmnopqrstuvwxyz ")
    pieces = texts.select("lang", F.explode(F.split(lower, r"[.,;:!?\x0A-\x0D]")).alias("piece")).select(
        "lang", F.filter(F.split("piece", " "), lambda w: w != "").alias("words"))
    place = F.explode(F.expr(f"sequence(1, size(words) - {size - 1})"))
    return pieces.where(F.size("words") >= size).select("lang", "words", place.alias("at")).groupBy(
        "lang", F.array_join(F.slice("words", F.col("at"), F.lit(size)), " ").alias("phrase")).agg(
        F.count(F.lit(1)).alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 100, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur at least ``least`` times in a language, and all its words.

    Returns (lang, phrase, words, n) and (lang, total). Texts are cut into pieces at ``.,;:!?`` and
    line ends, and into words at blanks and tabs; A-Z count as lower case. Occurrences may overlap
    but stay within a piece. Null texts are empty, a null language is ``und``. Repeated rows count
    as often as they occur. Without words, both tables are empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).where("text != ''")

    found = cut_lineage(
        texts.mapInPandas(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n")).where(F.col("n") >= F.when(F.col("phrase") == "", 1).otherwise(least)))
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("total"))
    maybe = found.where("phrase != ''")
    counts = []
    for size in range(1, LONGEST + 1):
        if (maybe.agg(F.sum(F.octet_length("phrase") + 8)).first()[0] or 0) <= TRIE_BYTES:
            rows = maybe.select("lang", "phrase").toPandas()
            if rows.empty:
                break
            trie = spark.sparkContext.broadcast(Trie(rows["lang"], rows["phrase"]))
            read = texts.mapInPandas(lambda b, t=trie: _count_phrases(b, t.value), "code long, n long")
            read = read.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            read = cut_lineage(read.mapInPandas(lambda b, t=trie: _name_phrases(b, t.value),
                                                "lang string, phrase string, longer boolean, n long"))
            trie.destroy()
            exact, maybe = read.where("NOT longer"), read.where("longer")
        else:
            exact = maybe
            maybe = cut_lineage(_count_by_shuffle(texts, size + 1).where(F.col("n") >= least))
        counts.append(exact.select("lang", "phrase", F.lit(size).alias("words"), "n"))
    if not counts:
        return maybe.select("lang", "phrase", F.lit(1).alias("words"), "n"), totals
    phrases = counts[0]
    for more in counts[1:]:
        phrases = phrases.unionByName(more)
    return phrases, totals


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two to five words of each language.

    Cut after its first k words, a phrase that occurs ``a`` times among ``n`` words has parts that occur
    ``l`` and ``r`` times. Its score is floor(1000 * a * n / (l * r)) at the cut where this is lowest,
    the first such cut if several are. Phrases that only occur within a longer one are left out.
    Returns lang, rank (from 1), phrase, a, l, r, n and score, ordered by score and ``a``, the largest
    first, then by phrase. See :func:`frequent_phrases` for words, nulls and empty tables.
    """
    counted, totals = frequent_phrases(docs, least, text_col, lang_col)
    part = lambda name, n: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    split = F.split("phrase", " ")
    cuts = counted.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({
        "first": F.array_join(F.slice(split, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ")})
    cuts = cut_lineage(cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))

    # A phrase within a longer one that is as frequent lies, too, within one of just one more word.
    within = cuts.where("k = words - 1 AND l = a").select("lang", F.col("first").alias("phrase")).union(
        cuts.where("k = 1 AND r = a").select("lang", "rest"))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    scored = cuts.join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang").withColumn(
        "score", F.call_function("div", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"),
                                 exact("l") * exact("r")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(within, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "n", "cut.*")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the table ``documents``."""
    return collocations(load(spark, data_dir, "documents"))
