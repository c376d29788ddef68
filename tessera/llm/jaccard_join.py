"""Link texts whose word shingles overlap, by prefix filters under several token orders.

In any fixed order of all shingles, two sets with a Jaccard similarity of ``threshold`` share one of the
first few shingles of each. The orders here start with the rarest shingles and break ties by different
hashes. A pair must share a shingle in every order's prefix before its whole sets are compared.

Texts with the same set are one node. Sets with too many shingles found nowhere else can't have a
partner and leave early. The others meet in cells, one per smallest node among the holders of a prefix
shingle; a large cell is compared in blocks. A cell passes on the links that connect its nodes, not all
pairs, and every pair is compared in one cell only. Shingles and nodes are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.keyfilter import rows_of
from tessera.llm.wordhash import mix, shingle_hashes
from tessera.operators.components import connected_components
from tessera.session import run_dir, shared_dir, write_table

#: Nodes on each side of one comparison: a larger cell is cut into blocks of about this many.
BLOCK = 256


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(rows: pd.DataFrame, words: int, part: float) -> pd.DataFrame:
    """``rows`` with its ``text`` replaced by ``n_shingles``, ``node`` and the ``shingles`` in the lowest ``part`` of the hash range."""
    top = np.uint64(min(part, 0.999) * 2.0**64)
    sets = [shingle_hashes(t, words) for t in rows["text"]]
    out = rows.drop(columns="text")
    out["n_shingles"] = [len(s) for s in sets]
    out["node"] = [_node(s) for s in sets]
    out["shingles"] = [(s if part >= 1 else s[: np.searchsorted(s, top)]).view(np.int64) for s in sets]
    return out


def sampled_sets(texts: DataFrame, words: int, part: float) -> DataFrame:
    """Size, node and part of the shingles of every row of ``texts`` (columns ``text`` and ``text_key``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield _sets(batch.iloc[at : at + 1000], words, part)

    return texts.mapInPandas(run, "text_key bigint, n_shingles bigint, node bigint, shingles array<bigint>")


def full_sets(texts: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """``node``, ``copies``, ``n_shingles`` and all ``shingles`` of the nodes in ``wanted`` (``node``, ``copies``, ``text_key``)."""
    found = rows_of(texts, wanted.select("text_key"), "text_key").dropDuplicates(["text_key"])
    return sampled_sets(found, words, 1.0).join(wanted, ["node", "text_key"]).select("node", "copies", "n_shingles", "shingles")


def rare_prefixes(sets: DataFrame, threshold: float, orders: int) -> DataFrame:
    """The nodes that share a prefix shingle with others: ``node``, ``copies``, ``n_shingles``, ``shared`` and ``prefixes``.

    ``shared`` are the node's shingles that other nodes have too, ``prefixes`` those of them in each order's prefix.
    """
    rows = sets.select("node", F.explode("shingles").alias("s"))
    common = rows.groupBy("s").agg(F.count(F.lit(1)).cast("int").alias("n")).where("n > 1")
    shared = rows.join(common, "s").groupBy("node").agg(F.collect_list("n").alias("n"), F.collect_list("s").alias("shared"))

    @F.pandas_udf("array<array<bigint>>")
    def first(size: pd.Series, counts: pd.Series, shingles: pd.Series) -> pd.Series:
        out = []
        for total, n, s in zip(size, counts, shingles):
            length = len(s) - math.ceil(threshold * total - 1e-9) + 1
            keys = [mix(s.view(np.uint64) + np.uint64(977 * k)) for k in range(orders)]
            out.append([s[np.lexsort((key, n))[: max(0, length)]] for key in keys])
        return pd.Series(out)

    sized = shared.join(sets.select("node", "copies", "n_shingles"), "node")
    prefixes = sized.select("node", "copies", "n_shingles", "shared", first("n_shingles", "n", "shared").alias("prefixes"))
    return prefixes.where(F.size(F.get("prefixes", F.lit(0))) > 0)


def cells(prefixes: DataFrame) -> DataFrame:
    """The nodes to compare, dealt to the block pairs (``home``, ``lower``, ``upper``) of their cells.

    The home of a prefix shingle is its smallest node. ``homed`` has the node's shingles with this home.
    """
    heads = prefixes.select("node", F.explode(F.get("prefixes", F.lit(0))).alias("s"))
    homes = heads.groupBy("s").agg(F.min("node").alias("home"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = heads.join(homes, "s").groupBy("home", "node").agg(F.collect_set("s").alias("homed"))
    blocks = members.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "home").withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    members = members.withColumn("other", F.explode(others)).select(
        "home", F.least("side", "other").alias("lower"), F.greatest("side", "other").alias("upper"), "node", "side", "homed"
    )
    return members.join(prefixes, "node")


class _Laid:
    """Arrays laid end to end, with their values numbered by ``names``."""

    def __init__(self, arrays: list[np.ndarray], names: np.ndarray) -> None:
        self.sizes = np.array([len(a) for a in arrays])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.values = np.searchsorted(names, np.concatenate(arrays))

    def of(self, i: int) -> np.ndarray:
        return self.values[self.firsts[i] : self.firsts[i] + self.sizes[i]]


def compare(members: list[tuple], within: bool, threshold: float) -> list[tuple[int, int, int]]:
    """Compare the members (node, side, homed, copies, n_shingles, shared, prefixes) of one block pair.

    Gives links (a, b, 0) that connect whatever is linked, and (a, a, partners) with the number of documents
    that each node is linked to here.
    """
    node, side, homed, copies, sizes, sets, prefixes = map(list, zip(*members))
    n, side, copies, sizes = len(node), np.array(side), np.array(copies), np.array(sizes)
    names = np.unique(np.concatenate(sets))
    whole, heads = _Laid(sets, names), [_Laid([p[k] for p in prefixes], names) for k in range(len(prefixes[0]))]
    here, flag = np.zeros(len(names) + 1, bool), np.zeros(len(names), np.int64)
    here[np.searchsorted(names, np.concatenate(homed))] = True
    links, root, partners = [], np.arange(n), np.zeros(n, np.int64)
    for i in range(n - 1):
        fit = np.minimum(sizes[i], sizes) >= threshold * np.maximum(sizes[i], sizes) - 1e-9
        fit[: i + 1] = False
        if not within:
            fit &= side != side[i]
        for k, head in enumerate(heads):
            flag[head.of(i)] = 1
            if k == 0:  # compare the pair only where the first shingle that it shares is at home
                fit &= here[np.minimum.reduceat(np.where(flag[head.values] > 0, head.values, len(names)), head.firsts)]
            else:
                fit &= np.add.reduceat(flag[head.values], head.firsts) > 0
            flag[head.of(i)] = 0
        others = np.flatnonzero(fit)
        if not len(others):
            continue
        flag[whole.of(i)] = 1
        both = np.add.reduceat(flag[whole.values], whole.firsts)[others] if 4 * len(others) > n else np.array([flag[whole.of(j)].sum() for j in others])
        flag[whole.of(i)] = 0
        near = others[both >= threshold * (sizes[i] + sizes[others] - both) - 1e-9]
        partners[i] += copies[near].sum()
        partners[near] += copies[i]
        for j in near:
            if root[j] != root[i]:
                links.append((node[i], node[j], 0))
                root[root == root[j]] = root[i]
    return links + [(node[i], node[i], int(partners[i])) for i in np.flatnonzero(partners)]


def cell_links(dealt: DataFrame, threshold: float) -> DataFrame:
    """The outcome of ``compare`` for every block pair: ``a``, ``b`` and ``partners``."""
    columns = ["node", "side", "homed", "copies", "n_shingles", "shared", "prefixes"]
    place = ["home", "lower", "upper"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = lambda rows: pd.DataFrame(rows, columns=["a", "b", "partners"])
        members, last = [], None
        for batch in batches:
            found = []
            for at, member in zip(batch[place].itertuples(index=False, name=None), batch[columns].itertuples(index=False, name=None)):
                if at != last and members:
                    found += compare(members, last[1] == last[2], threshold)
                    members = []
                last = at
                members.append(member)
            yield frame(found)
        if members:
            yield frame(compare(members, last[1] == last[2], threshold))

    return dealt.repartition(*place).sortWithinPartitions(*place).select(*place, *columns).mapInPandas(run, "a bigint, b bigint, partners bigint")


def link_texts(docs: DataFrame, words: int = 5, threshold: float = 0.8, orders: int = 2, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``near``: ``n_shingles``, ``component`` and ``n_links``.

    Words are split at white space, with the letters A to Z in lower case. ``component`` is equal for documents that
    are connected by links of similarity ``threshold`` or more; ``n_links`` counts a document's direct partners. Texts with fewer
    than ``words`` words are one shingle. Null texts and texts without words have no shingles, a null component and no
    links. Ids play no part: null and repeated ids are rows like any other, and repeated texts are linked. A column that is
    itself named ``near`` is replaced. An empty table gives an empty table.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    # The sample must show more unshared shingles than a linked set may have; a fifth of them is needed to tell at high thresholds.
    part = min(1.0, max(0.2, 1.5 * (1 - threshold)))
    # Hashing the texts again for the sample takes less than keeping its shingles on disk.
    sampled = sampled_sets(texts, words, 0.0).drop("shingles").checkpoint()
    nodes = sampled.where("n_shingles > 0").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("text_key").alias("text_key"))

    # Copies repeat their node's shingles; the partial aggregates merge them before the shuffle.
    holders = sampled_sets(texts, words, part).select("node", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    alone = holders.where("node = last").groupBy("node").agg(F.count(F.lit(1)).alias("alone"))
    size = sampled.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"))
    chance = F.coalesce("alone", F.lit(0)) <= (1 - threshold) * F.col("n_shingles") + 1e-9
    wanted = nodes.join(size, "node").join(alone, "node", "left").where(chance).select("node", "copies", "text_key").checkpoint()

    sets = full_sets(texts, words, wanted).checkpoint()
    found = cell_links(cells(rare_prefixes(sets, threshold, orders).checkpoint()), threshold).checkpoint()
    roots = connected_components(found.where("a != b").select("a", "b"))
    partners = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    labels = nodes.select("node", "copies").join(roots, "node", "left").join(partners, "node", "left")
    labels = labels.select("node", F.coalesce("root", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    by_text = sampled.dropDuplicates(["text_key"]).select("text_key", "n_shingles", "node").join(labels, "node", "left")
    near = F.struct("n_shingles", "component", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    by_text = by_text.select(F.col("text_key").alias("_text_key"), near.alias("near"))
    return docs.drop("near").withColumn("_key", F.xxhash64(text)).join(by_text, F.col("_key") == F.col("_text_key")).drop("_key", "_text_key")


def keep_one(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each linked group the document with the smallest id stays.

    Null ids come last; of equal ids with different texts one text stays. Rows that repeat both id and text count as one
    document. Texts without words are linked with nothing and stay. All columns are kept.
    """
    key = F.xxhash64(text)
    linked = link_texts(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), key.alias("key")), words, threshold)
    linked = linked.where("near.n_links > 0").select("near.component", F.struct(F.col("id").isNull().alias("last"), "id", "key").alias("place")).checkpoint()
    first = linked.groupBy("component").agg(F.min("place").alias("first"))
    gone = linked.join(first, "component").where("place != first").select(F.col("place.id").alias("_id"), F.col("place.key").alias("_gone")).distinct()
    # As a written table its size is known before the join, so the texts aren't shuffled while it is small.
    gone = write_table(gone, run_dir(docs.sparkSession, "near_copies"))
    return docs.join(gone, (key == F.col("_gone")) & F.col(id_col).eqNullSafe(F.col("_id")), "left_anti")
