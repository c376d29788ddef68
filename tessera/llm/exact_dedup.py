"""Find identical texts and keep one row of each.

Texts are compared byte for byte in radix tries. Every task first folds the rows it reads into a trie
of its own, so a text that fills a third of the table leaves each task once. The distinct texts are then dealt
by length and content hash, and each partition inserts them into one trie again, in that order.
Tries hold a bounded number of bytes: the first kind gives up its largest subtree to the shuffle when
it is full, the second hands on the subtrees whose lengths and hashes have passed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

TEXTS = "bytes bigint, sha binary, content binary, keep_id bigint, n bigint"
OWNERS = "sha binary, keep_id bigint, n bigint"
#: Stands for a null id, below all others.
NO_ID = -(1 << 63)


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[:mid] == b[:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class RadixTrie:
    """A compressed trie of byte strings; each end node holds the largest id and a row count.

    A node is a list of its label, its children by first byte, and its end value or None.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held = 0

    def insert(self, content: bytes, owner: int, n: int = 1) -> None:
        node, at = self.root, 0
        while at < len(content):
            child = node[1].get(content[at])
            if child is None:
                child = [content[at:], {}, None]
                node[1][content[at]] = child
                self.held += len(child[0]) + 200
            elif not content.startswith(child[0], at):
                k = _common(child[0], content[at : at + len(child[0])])
                upper = [child[0][:k], {child[0][k]: child}, None]
                child[0] = child[0][k:]
                node[1][content[at]] = child = upper
                self.held += 200
            node, at = child, at + len(child[0])
        node[2] = (owner, n) if node[2] is None else (max(node[2][0], owner), node[2][1] + n)

    def _walk(self, node: list, before: bytes) -> Iterator[tuple[bytes, int, int]]:
        stack = [(node, before)]
        while stack:
            node, before = stack.pop()
            content = before + node[0]
            if node[2] is not None:
                yield content, *node[2]
            stack += [(child, content) for child in node[1].values()]

    def take_all(self) -> Iterator[tuple[bytes, int, int]]:
        """Every string with its value; the trie is empty afterwards."""
        node, self.root, self.held = self.root, [b"", {}, None], 0
        yield from self._walk(node, b"")

    def take_largest(self) -> Iterator[tuple[bytes, int, int]]:
        """The strings of the root's largest subtree, which leaves the trie."""
        size = lambda node: len(node[0]) + 200 + sum(len(c[0]) + 200 for c in node[1].values())
        key = max(self.root[1], key=lambda k: size(self.root[1][k]))
        taken = list(self._walk(self.root[1].pop(key), b""))
        self.held = max(0, self.held - sum(len(c) for c, _, _ in taken)) if self.root[1] else 0
        yield from taken


def _fold(trie_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(found) -> Iterator[pd.DataFrame]:
            part, size = [], 0
            for content, owner, n in found:
                part.append((len(content), hashlib.sha256(content).digest(), content, owner, n))
                size += len(content)
                if size > 8 << 20:
                    yield frame(part)
                    part, size = [], 0
            if part:
                yield frame(part)

        def frame(part: list) -> pd.DataFrame:
            return pd.DataFrame(part, columns=["bytes", "sha", "content", "keep_id", "n"])

        trie = RadixTrie()
        for batch in batches:
            for owner, content in zip(batch["id"].tolist(), batch["content"].tolist()):
                trie.insert((content or b"").lower(), owner)
                while trie.held > trie_bytes:
                    yield from rows(trie.take_largest())
        yield from rows(trie.take_all())

    return run


def _own(trie_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(found) -> pd.DataFrame:
            part = [(hashlib.sha256(content).digest(), owner, n) for content, owner, n in found]
            return pd.DataFrame(part, columns=["sha", "keep_id", "n"])

        trie, last = RadixTrie(), None
        for batch in batches:
            for size, sha, content, owner, n in zip(*(batch[c].tolist() for c in ("bytes", "sha", "content", "keep_id", "n"))):
                if trie.held > trie_bytes and (size, sha) != last:
                    yield frame(trie.take_all())
                trie.insert(content, owner, int(n))
                last = (size, sha)
        yield frame(trie.take_all())

    return run


@F.pandas_udf(BinaryType())
def text_digest(content: pd.Series) -> pd.Series:
    """SHA-256 of UTF-8 bytes with A to Z in lower case; null counts as empty."""
    return content.map(lambda x: hashlib.sha256((x or b"").lower()).digest())


def text_owners(docs: DataFrame, id_col: str = "doc_id", text: str = "text", trie_bytes: int = 16 << 20) -> DataFrame:
    """One row per distinct text: ``sha`` (of the text with A to Z in lower case), ``keep_id`` and ``n`` rows.

    ``keep_id`` is the largest id among the text's rows, null when all are null.
    """
    rows = docs.select(F.coalesce(id_col, F.lit(NO_ID)).alias("id"), F.col(text).cast("binary").alias("content"))
    folded = rows.mapInPandas(_fold(trie_bytes), TEXTS)
    dealt = folded.repartition("bytes", "sha").sortWithinPartitions("bytes", "sha")
    return dealt.mapInPandas(_own(trie_bytes), OWNERS).withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical with the letters A to Z in lower case; null counts as empty. Of each
    group the row with the largest id is kept; of rows that repeat this id too, one. Null ids come
    last. Other columns are ignored; an empty table gives an empty table.
    """
    rows = docs.select(F.col(id_col), text_digest(F.col(text).cast("binary")).alias("sha"))
    turn = F.row_number().over(Window.partitionBy("sha", id_col).orderBy(F.lit(1)))
    joined = rows.withColumn("_turn", turn).join(text_owners(docs, id_col, text), "sha")
    kept = F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("_turn") == 1)
    return joined.select(id_col, "keep_id", F.col("n").alias("group_size"), kept.alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_groups`` keeps, with all their columns."""
    place = {"_digest": text_digest(F.col(text).cast("binary")), "_id": F.coalesce(id_col, F.lit(NO_ID))}
    owners = text_owners(docs, id_col, text).select(F.col("sha").alias("_digest"), F.coalesce("keep_id", F.lit(NO_ID)).alias("_id"))
    return docs.withColumns(place).join(owners, ["_digest", "_id"], "left_semi").dropDuplicates(["_digest", "_id"]).select(*docs.columns)
