"""Remove every byte that lies in a long string found more than once.

Strings of ``length`` bytes are compared as a whole, at every position of every text. The smallest hash of
the short grams in such a string marks a place in it, the same one in every copy. The strings with the same
mark in one text form a stretch; a text has few stretches, and stretches that are found again whole
settle most repeats. Where stretches with equal marks differ, around the ends of a repeat, the strings on
the side of the mark that they share are hashed one by one and matched exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.keyfilter import rows_of
from tessera.llm.wordhash import range_hashes
from tessera.session import run_dir, shared_dir, write_table

GRAM = 16
#: Stretches with one mark that are compared in one task; more are dealt by their strings' hashes.
TOGETHER = 2048


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, end of starts, place of the mark, its hash and the content hash of every stretch of ``data``, in order."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(data, at, at + GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, size = length - GRAM + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[: len(least) - span + size], least[span - size :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(first[1:], len(place))
    content = range_hashes(data, first, end - 1 + length)
    return first, end, place[first], grams[place[first]].view(np.int64), content.view(np.int64)


def _bytes(content: bytes | None) -> np.ndarray:
    return np.frombuffer(content or b"", np.uint8)


def marks(texts: DataFrame, length: int) -> DataFrame:
    """``text_key``, ``mark``, ``stretch`` (its content hash), ``left`` and ``right`` of all stretches of all texts.

    A string of ``length`` bytes reaches over half its length to the left or to the right of its mark. ``left`` and ``right``
    hash these halves in 32 bits, so stretches of one mark without an equal half have no string in common. For a half that
    no string of the stretch can hold they repeat ``stretch``.
    """
    half = (length + GRAM) // 2

    def found(content: bytes | None) -> tuple[np.ndarray, ...]:
        data = _bytes(content)
        first, end, place, mark, stretch = stretches(data, length)
        if not len(first):
            return mark, stretch, mark.astype(np.int32), mark.astype(np.int32)
        sides = []
        for start, there in ((place + GRAM - half, place + GRAM - half >= first), (place, place + half <= end - 1 + length)):
            start = np.where(there, start, 0)
            sides.append(np.where(there, range_hashes(data, start, start + half).view(np.int64), stretch).astype(np.int32))
        return mark, stretch, *sides

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [found(c) for c in batch["content"]]
            if parts:
                columns = {name: np.concatenate([p[k] for p in parts]) for k, name in enumerate(("mark", "stretch", "left", "right"))}
                yield pd.DataFrame({"text_key": np.repeat(batch["text_key"].to_numpy(), [len(p[0]) for p in parts]), **columns})

    return texts.mapInPandas(run, "text_key bigint, mark bigint, stretch bigint, left int, right int")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """The hashed strings of the stretches in column ``asked`` (structs of stretch, parts and side), dealt to ``parts``.

    ``side`` is 0 for the strings that hold the half to the left of the mark and 1 for those that hold the right one.
    """
    half = (length + GRAM) // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content, asked in zip(batch["content"], batch["asked"]):
                data, parts, sides = _bytes(content), {a["stretch"]: a["parts"] for a in asked}, {(a["stretch"], a["side"]) for a in asked}
                for first, end, place, mark, stretch in zip(*stretches(data, length)):
                    if n := parts.pop(stretch, 0):
                        low = 0 if (stretch, 0) in sides else max(0, place + half - length - first)
                        high = end - first if (stretch, 1) in sides else min(end, place + GRAM - half + 1) - first
                        at = np.arange(low, high)
                        hashes = range_hashes(data[first : end - 1 + length], at, at + length)
                        part = hashes % np.uint64(n)
                        for k in range(n):
                            here = part == k
                            if here.any():
                                rows.append((mark, k, stretch, low, at[here].astype(np.int32).tobytes() if n > 1 else b"", hashes[here].tobytes()))
            yield pd.DataFrame(rows, columns=["mark", "part", "stretch", "low", "at", "hashes"])

    return texts.mapInPandas(run, "mark bigint, part int, stretch bigint, low int, at binary, hashes binary")


def _matched(strings: DataFrame) -> DataFrame:
    """``stretch`` and ``at`` (packed offsets) of the strings that another stretch with the same mark has too."""

    def match(group: list[tuple[int, int, bytes, bytes]]) -> Iterator[tuple[int, bytes]]:
        group = list({row[0]: row for row in group}.values())
        if len(group) > 1:
            hashes = np.frombuffer(b"".join(row[-1] for row in group), np.uint64)
            _, back, count = np.unique(hashes, return_inverse=True, return_counts=True)
            again, first = count[back] > 1, 0
            for stretch, low, at, own in group:
                at = np.frombuffer(at, np.int32) if at else np.arange(low, low + len(own) // 8, dtype=np.int32)
                found = at[again[first : first + len(at)]]
                first += len(at)
                if len(found):
                    yield stretch, found.tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, last = [], None
        for batch in batches:
            out = []
            for mark, part, *row in batch[["mark", "part", "stretch", "low", "at", "hashes"]].itertuples(index=False, name=None):
                if (mark, part) != last:
                    out += match(group)
                    group, last = [], (mark, part)
                group.append(tuple(row))
            yield pd.DataFrame(out, columns=["stretch", "at"])
        yield pd.DataFrame(list(match(group)), columns=["stretch", "at"])

    dealt = strings.repartition("mark", "part").sortWithinPartitions("mark", "part")
    return dealt.mapInPandas(run, "stretch bigint, at binary")


def _removed(content: bytes, found: dict[int, list | None], length: int) -> np.ndarray:
    """Starts and ends of the maximal runs of repeated bytes."""
    data = _bytes(content)
    edges = np.zeros(len(data) + 1, np.int64)
    for first, end, _, _, stretch in zip(*stretches(data, length)):
        if stretch in found:
            parts = found[stretch]
            if parts is None:
                edges[first] += 1
                edges[end - 1 + length] -= 1
            else:
                for part in parts:
                    at = first + np.frombuffer(part, np.int32)
                    edges[at] += 1
                    edges[at + length] -= 1
    inside = np.concatenate([[0], np.cumsum(edges)[:-1] > 0, [0]]).astype(np.int8)
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2)


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``repeats``: ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` and ``kept_sha256``.

    A byte is removed when a string of ``length`` UTF-8 bytes that holds it starts anywhere else too, in the same text or
    another; all strings are judged on the input. ``spans`` has the start and end of each removed run, ``kept_sha256`` the
    digest of the bytes that are left. Null counts as empty. Repeated rows are copies of one another; ids
    play no part. A column that is itself named ``repeats`` is replaced; an empty table gives an empty table.
    """
    shared_dir(docs.sparkSession)
    key = F.xxhash64(F.coalesce(text, F.lit("")))
    texts = docs.select(key.alias("text_key"), F.col(text).cast("binary").alias("content"))
    placed = write_table(marks(texts, length), run_dir(docs.sparkSession, "marks"))
    kinds = placed.groupBy("mark", "stretch", "left", "right").agg(F.count(F.lit(1)).alias("n"), F.min("text_key").alias("text_key"))
    kinds = write_table(kinds, run_dir(docs.sparkSession, "kinds"))
    shared = kinds.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    sides = F.posexplode(F.array("left", "right")).alias("side", "half")
    rivals = kinds.join(shared, "mark").select("mark", "text_key", "stretch", "kinds", sides)
    halves = rivals.groupBy("mark", "side", "half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    part = F.struct("stretch", F.ceil(F.col("kinds") / TOGETHER).cast("int").alias("parts"), "side")
    asked = rivals.join(halves, ["mark", "side", "half"]).groupBy("text_key").agg(F.collect_set(part).alias("asked"))
    matched = _matched(_strings(rows_of(texts, asked.checkpoint(), "text_key", once=True), length))
    some = matched.groupBy("stretch").agg(F.collect_list("at").alias("at"))
    whole = kinds.where("n > 1").select("stretch", F.lit(None).cast("array<binary>").alias("all"))
    known = some.join(whole.withColumn("whole", F.lit(True)), "stretch", "full").select("stretch", F.when(F.col("whole").isNull(), F.col("at")).alias("at"))
    found = placed.select("text_key", "stretch").distinct().join(known, "stretch").groupBy("text_key").agg(F.collect_list(F.struct("stretch", "at")).alias("found"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_key, content, pairs in zip(batch["text_key"], batch["content"], batch["found"]):
                spans = _removed(content, {p["stretch"]: p["at"] for p in pairs}, length)
                edges = [0, *spans.ravel().tolist(), len(content)]
                left = hashlib.sha256(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
                rows.append((text_key, int((spans[:, 1] - spans[:, 0]).sum()), len(spans), spans.tolist(), left.hexdigest()))
            yield pd.DataFrame(rows, columns=["_text_key", "n_removed", "n_spans", "spans", "kept_sha256"])

    touched = rows_of(texts, found.checkpoint(), "text_key", once=True)
    results = touched.mapInPandas(cut, "_text_key bigint, n_removed bigint, n_spans bigint, spans array<array<bigint>>, kept_sha256 string")
    content = F.coalesce(text, F.lit(""))
    own = F.struct(F.octet_length(content).cast("bigint").alias("n_bytes"), F.sha2(content.cast("binary"), 256).alias("sha"))
    out = docs.drop("repeats").withColumns({"_own": own, "_key": key}).join(results, F.col("_key") == F.col("_text_key"), "left")
    repeats = F.struct(
        F.col("_own.n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("spans", F.array().cast("array<array<bigint>>")).alias("spans"),
        F.coalesce("kept_sha256", "_own.sha").alias("kept_sha256"),
    )
    return out.select(*(F.col(c) for c in docs.columns if c != "repeats"), repeats.alias("repeats"))
