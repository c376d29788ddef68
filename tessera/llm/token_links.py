"""Align the tokens of two tokenizers over the same texts and count which ids stand for each other.

Byte offsets where tokens of both end cut a text into groups. Most groups are one token on each side with the same
bytes: a map from each id of the first vocabulary to the same-bytes id of the second recognizes them, and their
documents are counted in vectors of vocabulary length. Only the links of other groups are shuffled as pairs of
ids. The counts of frequent pairs, a table of limited size, go to every task; links with rarer pairs are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.bpe import SPLIT, Codec
from tessera.session import run_dir, write_table

#: Characters of text that are aligned at once; a longer text is aligned by itself.
CHARACTERS = 1 << 19
#: Pairs of ids whose counts every task gets, at most.
FREQUENT = 1 << 20
SPACE_MARK = "▁"


def ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to n - 1 for every n in ``sizes``, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


class Aligner:
    """Both tokenizers with the byte lengths of their tokens and the map of equal ones. Ids are below 2^16."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.bytes = Codec(byte_file)
        ranks = {token: i for i, token in self.bytes.pieces.items() if i not in self.bytes.special.values()}
        self.bytes.special = {}  # their strings are plain text here
        self.bytes.engine = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        count = self.pieces.get_piece_size()
        self.content = [
            bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in range(count)
        ]
        self.lengths = np.zeros(1 + max(self.bytes.pieces), np.int64), np.array([len(c) for c in self.content])
        for i, token in self.bytes.pieces.items():
            self.lengths[0][i] = len(token)
        order = sorted(range(count), key=lambda i: not self.pieces.is_byte(i))
        named = {self.content[i]: i for i in order if not self.pieces.is_control(i) and not self.pieces.is_unknown(i)}
        self.same = np.array([named.get(self.bytes.pieces.get(i), -1) for i in range(len(self.lengths[0]))])
        first, second = [str(i) for i in range(len(self.same))], [str(i) for i in range(count)]
        # Every id with the sign that follows it: the same side goes on, the other side comes, the text ends.
        self.names = np.array([n + s for ids, signs in ((first, ",|"), (second, (",", ";", ""))) for s in signs for n in ids], object)
        self.no_line_breaks = not any(b"\n" in c for i, c in enumerate(self.content) if not self.pieces.is_byte(i))

    def piece_ids(self, text: str) -> list[int]:
        """Ids of the second tokenizer. No piece holds a line break, so a long text is taken in stretches that start with one."""
        ids, at = [], 0
        while self.no_line_breaks and len(text) - at > CHARACTERS and (end := text.find("\n", at + CHARACTERS)) > 0:
            ids += self.pieces.encode(text[at:end])[at > 0 :]  # without the blank that is put before each stretch
            at = end
        return ids + self.pieces.encode(text[at:])[at > 0 :]

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text the numbers of tokens, groups and links, the groups' digest, and its different links with how often each occurs."""
        found = []
        for i, text in enumerate(texts):
            if text:
                b = self.piece_ids(text)
                if b"".join([self.content[j] for j in b]) == b" " + text.encode():
                    found.append((i, np.array([j for part in self.bytes.encode(" " + text) for j in part]), np.array(b)))
        n = len(texts)
        out = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")} | {"sha": [""] * n}
        if not found:
            return out | {"text": np.zeros(0, np.int64), "a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64), "times": np.zeros(0, np.int64)}
        at = np.array([i for i, _, _ in found])
        sizes = [np.array([len(f[k]) for f in found]) for k in (1, 2)]
        out["n_a"][at], out["n_b"][at] = sizes
        a, b = (np.concatenate([f[k] for f in found]) for k in (1, 2))
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a = end_b[np.searchsorted(end_b, end_a)] == end_a
        last_b = end_a[np.searchsorted(end_a, end_b)] == end_b
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        owner = np.repeat(at, sizes[0])[last_a]
        out["n_groups"] += np.bincount(owner, minlength=n)
        np.add.at(out["n_links"], owner, in_a * in_b)

        # The tokens of both sides in the order of their groups, each with its sign.
        line, before_b, after_a = np.empty(len(a) + len(b), np.int64), np.cumsum(in_b) - in_b, np.cumsum(in_a)
        final = np.zeros(len(b), bool)
        final[np.cumsum(sizes[1]) - 1] = True
        line[np.arange(len(a)) + before_b[group_a]] = a + len(self.same) * last_a
        line[np.arange(len(b)) + after_a[group_b]] = 2 * len(self.same) + b + len(self.content) * (last_b.astype(int) + final)
        ends = np.cumsum(sizes[0] + sizes[1])
        for i, start, end in zip(at.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            out["sha"][i] = hashlib.sha256("".join(self.names[line[start:end]]).encode()).hexdigest()

        single = (in_a == 1) & (in_b == 1)
        one_a, one_b = a[single[group_a]], b[single[group_b]]
        # Other groups link every different id of one side to every one of the other, as often as both occur.
        (key_a, times_a), (key_b, times_b) = (
            np.unique((group[~single[group]] << 16) | ids[~single[group]], return_counts=True) for group, ids in ((group_a, a), (group_b, b))
        )
        different = np.bincount(key_b >> 16, minlength=len(in_a))
        first = np.cumsum(different) - different
        repeat = different[key_a >> 16]
        partner = np.repeat(first[key_a >> 16], repeat) + ranges(repeat)
        text = np.concatenate([owner[single], np.repeat(owner[key_a >> 16], repeat)])
        links = (text << 32) | (np.concatenate([one_a, np.repeat(key_a & 0xFFFF, repeat)]) << 16) | np.concatenate([one_b, key_b[partner] & 0xFFFF])
        times = np.concatenate([np.ones(len(one_a), np.int64), np.repeat(times_a, repeat) * times_b[partner]])
        order = np.argsort(links)
        links, times = links[order], times[order]
        starts = np.flatnonzero(np.diff(links, prepend=-1))
        links, times = links[starts], np.add.reduceat(times, starts)
        return out | {"text": links >> 32, "a": (links >> 16) & 0xFFFF, "b": links & 0xFFFF, "times": times}


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One per Python worker."""
    return Aligner(byte_file, piece_file)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values))


ALIGNED = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}
ALIGNED |= {"_same": "array<int>", "_same_times": "array<int>", "_pairs": "array<int>", "_pair_times": "array<int>"}


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` without its texts, but with their alignments: counts, digest, links with equal bytes (``_same``) and others (``_pairs``).

    A pair is one number, the first id in its upper 16 bits.
    """
    kept = [c for c in docs.columns if c != text and c not in ALIGNED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            start, sizes = 0, np.cumsum([1 + len(t or "") for t in batch.column(len(kept)).to_pylist()])
            while start < batch.num_rows:
                reach = (sizes[start - 1] if start else 0) + CHARACTERS
                n = max(1, int(np.searchsorted(sizes, reach, "right")) - start)
                rows = batch.slice(start, n)
                got = both.align(rows.column(len(kept)).to_pylist())
                same = both.same[got["a"]] == got["b"]
                pairs = ((got["a"] << 16) | got["b"]).astype(np.uint32).view(np.int32)
                lists = [_lists(got["text"][same], v[same].astype(np.int32), n) for v in (got["a"], got["times"])]
                lists += [_lists(got["text"][~same], v[~same].astype(np.int32), n) for v in (pairs, got["times"])]
                counts = [pa.array(got[c], pa.string() if c == "sha" else pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links", "sha")]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *counts, *lists], names=[*kept, *ALIGNED])
                start += n

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text))
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in ALIGNED.items()))
    return rows.mapInArrow(run, StructType(rows.schema.fields[:-1] + added.fields))


def same_counts(aligned: DataFrame) -> np.ndarray:
    """In how many rows each id of the first vocabulary is linked to the id with equal bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["a", "n"])

    found = aligned.select("_same").mapInArrow(count, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << 16, np.int64)
    out[found["a"].to_numpy(int)] = found["n"].to_numpy()
    return out


def _split_by_count(counts: DataFrame, most: int) -> int:
    """The least count of a pair at which at most ``most`` pairs have that count or more; counts are told apart to an eighth."""
    step = F.floor(F.log2("n") * 8).cast("int").alias("step")
    sizes = sorted(counts.groupBy(step).agg(F.count(F.lit(1)).alias("pairs")).collect(), reverse=True)
    least, total = None, 0
    for step, pairs in sizes:
        total += pairs
        if total > most:
            break
        least = step
    return 1 << 62 if least is None else 0 if total <= most else int(np.ceil(2 ** (least / 8)))


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without its texts, but with ``n_a, n_b, n_groups, n_links, n_best, count_sum`` and ``groups_sha256``.

    ``byte_file`` is a byte-level BPE vocabulary in JSON, which reads a blank and the text, ``piece_file`` a sentencepiece model,
    which puts that blank there itself. All tokens of a group are linked across. A pair's count is the number of rows that
    hold it. ``n_best`` counts the links whose pair has the highest count of its first id, ``count_sum`` adds up the counts of all
    links. The digest is of the groups as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that the second tokenizer
    doesn't give back byte for byte, have zeros and an empty digest. Repeated rows count each. Columns with one of these
    names are replaced; an empty table stays empty.
    """
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "token_links")
    rows = docs.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id())
    aligned = write_table(aligned_texts(rows, byte_file, piece_file, text), f"{out}/aligned")
    counts = write_table(aligned.select(F.explode("_pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), f"{out}/counts")
    same = same_counts(aligned)
    best = same.copy()
    highest = counts.groupBy(F.shiftrightunsigned("pair", 16).alias("a")).agg(F.max("n").alias("n")).toPandas()
    best[highest["a"].to_numpy(int)] = np.maximum(best[highest["a"].to_numpy(int)], highest["n"])
    least = _split_by_count(counts, frequent)
    known = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((same, best, known["pair"].to_numpy(np.int32), known["n"].to_numpy(np.int64)))

    def places(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``pairs`` stand among the frequent ones, and whether they do."""
        names = shared.value[2]
        if not len(names):
            return np.zeros(len(pairs), int), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(names, pairs), len(names) - 1)
        return at, names[at] == pairs

    def joined(column: pd.Series) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int32), *column])

    @F.pandas_udf("n_best bigint, count_sum bigint")
    def totals(ids: pd.Series, id_times: pd.Series, pairs: pd.Series, pair_times: pd.Series) -> pd.DataFrame:
        same, best, _, frequencies = shared.value
        a, pair = joined(ids), joined(pairs)
        at, there = places(pair)
        n = np.concatenate([same[a], np.where(there, frequencies[at], 0) if len(frequencies) else np.zeros(len(pair), np.int64)])
        highest = best[np.concatenate([a, pair.view(np.uint32) >> 16])]
        row = np.concatenate([np.repeat(np.arange(len(c)), c.map(len).to_numpy(int)) for c in (ids, pairs)])
        times = np.concatenate([joined(id_times), joined(pair_times)]).astype(np.int64)
        sums = np.zeros((2, len(ids)), np.int64)
        np.add.at(sums[0], row, times * (n == highest))
        np.add.at(sums[1], row, times * n)
        return pd.DataFrame({"n_best": sums[0], "count_sum": sums[1]})

    found = aligned.withColumn("_totals", totals("_same", "_same_times", "_pairs", "_pair_times"))
    n_best, count_sum = F.col("_totals.n_best"), F.col("_totals.count_sum")
    if least:
        best_of = spark.createDataFrame(pd.DataFrame({"a": np.arange(len(best)), "best": best}))
        rare = counts.where(F.col("n") < least).join(F.broadcast(best_of), F.shiftrightunsigned("pair", 16) == F.col("a"))

        def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, times = (batch.column(k).flatten() for k in (1, 2))
                _, there = places(pairs.to_numpy())
                row = np.repeat(batch.column(0).to_numpy(), np.diff(batch.column(1).offsets.to_numpy()))
                yield pa.RecordBatch.from_arrays([pa.array(row[~there]), pairs.filter(pa.array(~there)), times.filter(pa.array(~there))], names=["_of", "pair", "times"])

        links = aligned.select("_row", "_pairs", "_pair_times").mapInArrow(unknown, "_of bigint, pair int, times int").join(rare, "pair")
        more = links.groupBy("_of").agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("n") * F.col("times")).alias("_sum"))
        found = found.join(more, F.col("_row") == F.col("_of"), "left")
        n_best, count_sum = n_best + F.coalesce("_best", F.lit(0)), count_sum + F.coalesce("_sum", F.lit(0))
    kept = [F.col(f"`{c}`") for c in aligned.columns if c not in ALIGNED and c != "_row"]
    return found.select(*kept, "n_a", "n_b", "n_groups", "n_links", n_best.alias("n_best"), count_sum.alias("count_sum"), "groups_sha256")
