"""Token counts by greedy longest match over a tokenizer's vocabulary.

The vocabulary becomes a trie over bytes. Where no longer match is possible, a node's failure link
leads to the node of what is left after the finished pieces, and the number of these pieces is
stored with it. A text is then read once, byte by byte, and pieces are counted, never built.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.tables import load

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are cut before matching: contractions, words, digits and signs with the blank before
# them, and other white space.
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass
class Matcher:
    """Counts the pieces of greedy longest match; the vocabulary must hold all single bytes."""

    vocabulary: list[bytes]
    remembered: int = 200_000
    _next: dict[int, int] = field(default_factory=dict, repr=False)  # node * 256 + byte -> node
    _fail: list[int] = field(default_factory=list, repr=False)
    _done: list[int] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        if missing := 256 - len({p for p in self.vocabulary if len(p) == 1}):
            raise ValueError(f"the vocabulary lacks {missing} single bytes")
        pieces, nodes = set(), [(0, 0)]
        for piece in self.vocabulary:
            at = 0
            for byte in piece:
                if (key := at << 8 | byte) not in self._next:
                    self._next[key] = len(nodes)
                    nodes.append((at, byte))
                at = self._next[key]
            pieces.add(at)
        self._fail, self._done = [0] * len(nodes), [0] * len(nodes)
        depth = [0] * len(nodes)
        for node, (parent, _) in enumerate(nodes[1:], 1):
            depth[node] = depth[parent] + 1
        for node in sorted(range(1, len(nodes)), key=depth.__getitem__):
            parent, byte = nodes[node]
            if node in pieces:
                self._done[node] = 1
            else:
                self._fail[node], more = self._step(self._fail[parent], byte)
                self._done[node] = self._done[parent] + more
        self._seen: dict[str, int] = {}

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and how many pieces were finished on the way."""
        done = 0
        while (after := self._next.get(node << 8 | byte)) is None:
            done += self._done[node]
            node = self._fail[node]
        return after, done

    def count(self, part: str) -> int:
        """The pieces of one part of a text; parts that come again are remembered."""
        if (known := self._seen.get(part)) is not None:
            return known
        node = total = 0
        for byte in part.encode():
            node, done = self._step(node, byte)
            total += done
        while node:
            total += self._done[node]
            node = self._fail[node]
        if len(part) < 40:
            if len(self._seen) >= self.remembered:
                self._seen.clear()
            self._seen[part] = total
        return total

    def length(self, text: str | None) -> int:
        """The tokens of a whole text, 0 for null."""
        return sum(map(self.count, _PARTS.findall(text))) if isinstance(text, str) else 0


def token_count(text: Column, vocabulary: list[bytes]) -> Column:
    """The number of tokens of each whole text; null and empty texts have none."""
    built: list[Matcher] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(Matcher(vocabulary))
        return pd.Series([built[0].length(t) for t in texts], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) of every document under a multilingual byte vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, VOCABULARY_FILE))
    return load(spark, data_dir, "documents").select(
        "doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))
