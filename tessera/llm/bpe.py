"""Encode texts with a byte-level BPE vocabulary as a stream, and decode token ids the same way.

The encoder holds a bounded stretch of text. It emits the tokens before a white-space edge, where no token
can cross, as soon as the edge is seen. In a longer run without such an edge it emits a token once
enough bytes follow it: ``lookahead`` is the longest way, in bytes, on which later bytes can change an
earlier token through the merge list. Tokens never merge across a settled edge, so the
rest can be encoded by itself. The decoder turns ids to bytes and bytes to text piece by piece.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts whose ids a task holds at the same time.
TEXTS_AT_ONCE = 256


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabulary files write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token that can still change where it ends.

    A merge on the right changes one on its left only if the left one comes later in the list and
    needs a token that the right one uses or makes. The result is the longest such chain.
    """
    reach: dict[str, int] = {}
    most = 1
    for left, right in merges:
        chain = len(right) + reach.get(right, 0)
        for token in (left, left + right):
            reach[token] = max(chain, reach.get(token, 0))
        most = max(most, chain)
    return most


class Codec:
    """The vocabulary of one tokenizer file with its streaming encoder and decoder."""

    def __init__(self, tokenizer: str, chunk: int = 1 << 16) -> None:
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in self.special.values()}
        self.engine = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.lookahead = sufficient_lookahead(pairs)
        self.chunk = max(chunk, 16 * self.lookahead)
        self.pieces = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def encode(self, text: str) -> Iterator[list[int]]:
        """The token ids of ``text`` in lists, each emitted once nothing later can change it."""
        at = 0
        while at < len(text):
            end = min(at + self.chunk, len(text))
            while at < end < len(text) and not (text[end] in " \n" and not text[end - 1].isspace()):
                end -= 1
            if end > at:
                yield self.engine.encode(text[at:end], allowed_special="all")
            else:
                end = at + self.chunk
                while end < len(text) and not (text[end] in " \n" and not text[end - 1].isspace()):
                    end += 1
                yield from self._long_run(text[at:end])
            at = end

    def _long_run(self, run: str) -> Iterator[list[int]]:
        """A run without a white-space edge, split as the vocabulary asks; long pieces go through a window."""
        import regex

        specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        at = 0
        for mark in [*specials.finditer(run), None]:
            for piece in regex.finditer(SPLIT, run[at : mark.start() if mark else len(run)]):
                yield from self._windows(piece.group().encode())
            if mark:
                yield [self.special[mark.group()]]
                at = mark.end()

    def _windows(self, piece: bytes) -> Iterator[list[int]]:
        at = 0
        while at < len(piece):
            window = piece[at : at + self.chunk // 4]
            ids = self.engine._encode_single_piece(window)
            if at + len(window) < len(piece):
                size, stable = 0, 0
                for stable, i in enumerate(ids):
                    if size + len(self.pieces[i]) > len(window) - self.lookahead:
                        break
                    size += len(self.pieces[i])
                ids, window = ids[:stable], window[:size]
            yield ids
            at += len(window)

    def decode(self, ids: Iterator[list[int]]) -> Iterator[str]:
        """The text of successive id lists; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        pieces = self.pieces
        for part in ids:
            yield state.decode(b"".join([pieces[i] for i in part]))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(tokenizer: str) -> Codec:
    """One codec per Python worker and file."""
    return Codec(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``token_ids`` (array of int) and ``n_tokens`` in place of any of these names.

    ``tokenizer`` is a byte-level BPE file in JSON that every executor can open. Special tokens that stand in a text become
    their ids; none are added. Null and empty texts have no tokens. Rows, ids and other columns stay as they are.
    """

    docs = docs.drop("token_ids", "n_tokens")
    at, names = docs.columns.index(text), [*docs.columns, "token_ids", "n_tokens"]
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                found = [[np.array(part, np.int32) for part in codec(tokenizer).encode(t or "")] for t in rows.column(at).to_pylist()]
                sizes = np.array([sum(map(len, parts)) for parts in found], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.int32), *(part for parts in found for part in parts)])
                ids = pa.ListArray.from_arrays(ends, values)
                yield pa.RecordBatch.from_arrays([*rows.columns, ids, pa.array(sizes)], names=names)

    return docs.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in column ``text``; null ids give an empty text."""

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(lambda x: "".join(codec(tokenizer).decode(iter([[] if x is None else x]))))

    return encoded.withColumn(text, texts(F.col(ids)))


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``round_trip``: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Both directions run as one stream, so that no text's ids are held at once: the digests are of the
    decimal ids joined by commas and of the decoded text. Null counts as empty.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        coder = codec(tokenizer)
        names = [str(i) for i in range(max(coder.pieces) + 1)]
        out = []
        for t in texts:
            count, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()

            def seen():
                nonlocal count
                for part in coder.encode(t or ""):
                    if part:
                        ids.update(("," if count else "").encode() + ",".join([names[i] for i in part]).encode())
                    count += len(part)
                    yield part

            for piece in coder.decode(seen()):
                decoded.update(piece.encode())
            out.append((count, ids.hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("round_trip", digests(F.col(text)))
