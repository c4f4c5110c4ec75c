"""Secrets left in texts: rules as regular expressions, searched through an inverted trigram index.

Every match of most rules must hold certain runs of three bytes ("sec", "ecr", "cre", ... for a rule on
``secret=``). They are read off the rule's expression once, as a Boolean query: a list of
alternatives, each a set of trigrams that must all occur. Each task indexes its texts a few million
characters at a time, as one sorted list of texts for each trigram that some query names. A rule is
tried only on the texts that the intersected lists leave. A rule without such trigrams, such as a long
run of hexadecimal digits, is tried on every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product
from re import _constants as node, _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.shared import slices
from skerry.tables import load

Query = list[frozenset[bytes]]
ANYTHING: Query = [frozenset()]
SPANS = "array<struct<kind: string, start: int, end: int>>"
_MOST = 64  # alternatives kept apart; beyond them a query asks for less, never for more
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped.

    Classes such as ``\\w`` and letter case follow ASCII.
    """

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0

    @property
    def expression(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


# Repeats of a class of characters always run to its end, so a least length can stand in the
# expression itself unless text may follow that a shorter match would have used up.
BASE_RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         any_case=True, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]
RULES = [
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("bearer", r"authorization: bearer [a-z0-9._~+/-]{16,}", any_case=True),
    Rule("login_url", r"://[^/\s:@]{1,100}:[^/\s:@]{1,100}@"),
]


def trigram_query(rule: Rule) -> Query:
    """The trigrams, in lower case, that a text must hold for ``rule`` to match; one set of them."""
    return _sequence(parser.parse(rule.pattern, rule.expression.flags))[1]


def _sequence(items: Sequence) -> tuple[set[bytes] | None, Query]:
    """All texts that ``items`` can match if these are few, and the trigrams that any match holds."""
    run, query, whole = {b""}, ANYTHING, True
    for item in items:
        texts, needs = _part(*item)
        if texts is not None and len(texts) * len(run) <= _MOST:
            run = {a + b for a in run for b in texts}
        else:
            query = _both(_both(query, _held(run)), needs)
            run, whole = {b""}, False
    return (run if whole else None), _both(query, _held(run))


def _part(kind: object, value: object) -> tuple[set[bytes] | None, Query]:
    if kind is node.LITERAL:
        return {chr(value).encode("utf-8", "surrogatepass").translate(_LOWER)}, ANYTHING
    if kind in (node.AT, node.ASSERT, node.ASSERT_NOT):
        return {b""}, ANYTHING
    if kind is node.IN:
        return _characters(value), ANYTHING
    if kind is node.SUBPATTERN:
        return _sequence(value[-1])
    if kind is node.ATOMIC_GROUP:
        return _sequence(value)
    if kind is node.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        texts = None if any(t is None for t, _ in found) else set().union(*(t for t, _ in found))
        return texts, _fewest([need for _, needs in found for need in needs])
    if kind in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT):
        least, most, items = value
        texts, needs = _sequence(items)
        if texts is not None and most <= 3 and len(texts) ** most <= _MOST:
            return {b"".join(p) for n in range(least, most + 1) for p in product(texts, repeat=n)}, ANYTHING
        return None, needs if least else ANYTHING
    return None, ANYTHING


def _characters(members: Sequence) -> set[bytes] | None:
    """The characters of a class, if they are few."""
    found: set[bytes] = set()
    for kind, value in members:
        if kind is node.RANGE and value[1] - value[0] < _MOST:
            found |= {chr(c).encode("utf-8", "surrogatepass").translate(_LOWER)
                      for c in range(value[0], value[1] + 1)}
        elif kind is node.LITERAL:
            found |= _part(kind, value)[0]
        else:
            return None
    return found


def _held(texts: set[bytes]) -> Query:
    return _fewest([frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts])


def _both(one: Query, two: Query) -> Query:
    return one if len(one) * len(two) > _MOST else _fewest([a | b for a in one for b in two])


def _fewest(needs: Query) -> Query:
    """The same query without alternatives that ask for more than another one does."""
    found: Query = []
    for need in sorted(set(needs), key=lambda n: (len(n), sorted(n))):
        if not any(other <= need for other in found):
            found.append(need)
    return found if len(found) <= _MOST else ANYTHING


def _number(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def postings(texts: list[str], named: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram of ``named`` that occurs, the positions of the texts that hold it, ascending.

    Trigrams are numbers of three bytes; texts are read as UTF-8 in lower case (A-Z only).
    """
    coded = [t.encode("utf-8", "surrogatepass").translate(_LOWER) for t in texts]
    data = np.frombuffer(b"\xff\xff".join(coded), np.uint8).astype(np.int32)  # no text has this byte
    if len(data) < 3:
        return {}
    wanted = np.zeros(1 << 24, bool)
    wanted[named] = True
    trigrams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    at = np.flatnonzero(wanted[trigrams])
    if not len(at):
        return {}
    ends = np.cumsum([len(c) + 2 for c in coded])
    pairs = np.unique(trigrams[at].astype(np.int64) << 32 | np.searchsorted(ends, at, "right"))
    found, first = np.unique(pairs >> 32, return_index=True)
    return dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:]), strict=True))


def candidates(query: Query, lists: dict[int, np.ndarray], texts: int) -> np.ndarray:
    """The positions of the texts that hold all trigrams of at least one alternative of ``query``."""
    left = np.zeros(texts, bool)
    for need in query:
        both = np.arange(texts)
        for held in sorted((lists.get(_number(t), both[:0]) for t in need), key=len):
            both = np.intersect1d(both, held, assume_unique=True)
        left[both] = True
    return np.flatnonzero(left)


@cache
def _prepared(rules: tuple[Rule, ...]) -> tuple[list[tuple[Rule, re.Pattern[str], Query]], np.ndarray]:
    asked = [(rule, rule.expression, trigram_query(rule)) for rule in rules]
    return asked, np.array(sorted({_number(t) for *_, q in asked for need in q for t in need}), np.int64)


def search(texts: list[str], rules: Sequence[Rule]) -> list[list[dict]]:
    """The secrets of each text, in the order of their starts and then of ``rules``."""
    asked, named = _prepared(tuple(rules))
    lists = postings(texts, named)
    found: list[list[tuple]] = [[] for _ in texts]
    for place, (rule, expression, query) in enumerate(asked):
        for i in candidates(query, lists, len(texts)):
            found[i] += [(m.start(), place, m.end()) for m in expression.finditer(texts[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [[{"kind": rules[place].kind, "start": start, "end": end} for start, place, end in sorted(f)]
            for f in found]


def secret_spans(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """An array of (kind, start, end) with the secrets in ``text``.

    ``start`` and ``end`` count characters from 0, ``end`` exclusive. Matches of one rule don't
    overlap, those of different rules may. Whole texts are searched, whatever their length; null and
    empty texts give an empty array.
    """
    rules = list(rules)

    @F.pandas_udf(SPANS)
    def spans(column: pd.Series) -> pd.Series:
        return pd.Series([found for _, texts in slices(column) for found in search(texts, rules)],
                         index=column.index, dtype=object)

    return spans(text)


def secrets_by_document(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text): counts and a digest of the base kinds, all spans.

    A span is written as kind:start:end. The digest is the SHA-256 of the base kinds' spans, so two
    runs can be compared without showing where secrets lie. Other columns are ignored; repeated and
    null ids keep their rows.
    """
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    found = docs.select("doc_id", secret_spans("text", rules).alias("found"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the texts of the table ``documents``."""
    return secrets_by_document(load(spark, data_dir, "documents"))
