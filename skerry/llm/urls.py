"""URL filters: rules by site and path, and a block list held in a cascade of Bloom filters.

A Bloom filter of the listed keys also passes some keys that aren't listed. All keys of the corpus are
known, so the second filter holds exactly those; it passes some listed ones, which the third filter
holds, and so on until no key is judged wrongly. The cascade is exact for every key of the corpus,
takes about ten bits a listed key, and is part of the query's expressions: judging a page needs no
join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.session import cut_lineage

HASHES = 4
BITS_PER_KEY = 6  # four hashes then pass about 6 % of other keys
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a site with its subdomains from a path on, as in ``example.org/en/``."""

    start: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        site, slash, rest = self.start.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    mixed = F.xxhash64(F.lit(level), key)
    one, two = F.shiftrightunsigned(mixed, 32), mixed.bitwiseAND(F.lit(0xFFFFFFFF))
    return [F.pmod(one + two * i, F.lit(bits)) for i in range(HASHES)]


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (at % 64).cast("int"))


@dataclass
class Cascade:
    """Bloom filters by level: their sizes in bits and their bits as text of 64-bit numbers."""

    levels: list[tuple[int, str]]

    def passes(self, key: Column, level: int) -> Column:
        bits, words = self.levels[level]
        held = F.split(F.lit(words), ",").cast("array<bigint>")  # folded to a constant array
        found = None
        for at in _positions(key, level, bits):
            word = F.get(held, F.floor(at / 64).cast("int"))
            own = word.bitwiseAND(_bit(at)) != 0
            found = own if found is None else found & own
        return found

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; exact for all keys that the cascade was built from."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self.passes(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(keys: DataFrame, key_col: str = "key", listed_col: str = "listed") -> Cascade:
    """A cascade for all of ``keys``. A key counts as listed if any of its rows says so.

    A filter's bits are set by a grouped ``bit_or``; only the finished filters reach Spark's driver.
    Null keys are passed over. Without listed keys the cascade is empty and contains nothing.
    """
    open_keys = cut_lineage(keys.where(F.col(key_col).isNotNull()).groupBy(
        F.col(key_col).alias("key")).agg(F.coalesce(F.bool_or(listed_col), F.lit(False)).alias("listed")))
    cascade = Cascade([])
    while True:
        level = len(cascade.levels)
        mine = open_keys.where(F.col("listed") == (level % 2 == 0))
        count = mine.count()
        if not count:
            return cascade
        bits = 64 * math.ceil(count * BITS_PER_KEY / 64)
        at = mine.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
        words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
            F.bit_or(_bit(F.col("at"))).alias("set"))
        held = [0] * (bits // 64)
        for row in words.toLocalIterator():
            held[row["word"]] = row["set"]
        cascade.levels.append((bits, ",".join(map(str, held))))
        open_keys = open_keys.where(cascade.passes(F.col("key"), level))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    The longest rule that fits decides; without one, pages whose host and path make up a key of
    ``listed`` (a column ``key``) are blocked and others allowed. A null URL or one without ``://``
    has an empty host and path and is allowed unless the empty key is listed.
    """
    parts = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    key = F.concat("host", "path")
    universe = parts.select(key.alias("key"), F.lit(False).alias("listed")).union(
        listed.select("key", F.lit(True)))
    cascade = build_cascade(universe)
    best = sorted(rules, key=lambda r: (-len(r.start), -len(r.start.partition("/")[0]), r.start))
    fitting = [(r, r.fits(F.col("host"), F.col("path"))) for r in best]
    rule = F.coalesce(*[F.when(fits, F.lit(r.start)) for r, fits in fitting],
                      F.lit(None).cast("string"))
    verdict = F.coalesce(*[F.when(fits, F.lit(r.verdict)) for r, fits in fitting],
                         F.when(cascade.contains(key), F.lit("block")).otherwise(F.lit("allow")))
    return parts.select(id_col, "host", "path", rule.alias("rule"), verdict.alias("verdict"))
