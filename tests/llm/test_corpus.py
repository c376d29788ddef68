"""Corpus operators against brute force, on small rows made up for these tests.

The rows hold nulls, empty and long texts, ties, repeated rows and extra columns with clashing names.
"""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import repeated_text
from tessera.llm.bpe import codec, decode_ids, encode_texts
from tessera.llm.exact_dedup import RadixTrie, drop_copies, exact_groups
from tessera.llm.html_text import main_text
from tessera.llm.jaccard_join import keep_one, link_texts
from tessera.llm.language_id import LanguageModel, label_languages
from tessera.llm.line_dedup import dedup_lines
from tessera.llm.mixing import emit_copies, mix_sources
from tessera.llm.quality_rules import clean_lines
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.sharding import shuffle_into_shards

SCHEMA = "doc_id bigint, text string, source string, size int, shard string, n double"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "pe", "so", "du", "vi", "gra")]


def made_up(n: int, seed: int = 1) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE = made_up(120)
TEXTS = [
    None, "", " \n\t", "One", "one", "ONE", "É", "é", BASE, BASE, BASE.upper(), BASE + " end", "start " + BASE, made_up(3000, 2),
    made_up(200, 3) + "\n" + BASE, "x" * 3000, "ab" * 900, made_up(60, 4), "😀 naïve <|endoftext|> café   tail  ",
]
ROWS = [(i if i != 4 else None, t, f"s{i % 3}" if i % 5 else None, 7, "old", None) for i, t in enumerate(TEXTS)]
ROWS.append(ROWS[8])


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower()


def test_exact_groups(docs, empty):
    ids = collections.defaultdict(list)
    for row in ROWS:
        ids[lower(row[1])].append(row[0])
    got = exact_groups(docs).collect()
    assert len(got) == len(ROWS) and sum(r.kept for r in got) == len(ids)
    want = {hashlib.sha256(t).hexdigest(): (max((i for i in g if i is not None), default=None), len(g)) for t, g in ids.items()}
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)
    assert exact_groups(empty).count() == drop_copies(empty).count() == 0


def test_trie_gives_back_what_it_took():
    trie, texts = RadixTrie(), [made_up(i % 7, i).encode() for i in range(60)]
    for i, text in enumerate(texts):
        trie.insert(text, i)
    found = list(trie.take_largest()) + list(trie.take_all())
    assert {c: (o, n) for c, o, n in found} == {t: (max(i for i, x in enumerate(texts) if x == t), texts.count(t)) for t in texts}


@pytest.mark.parametrize("words,threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_links_match_brute_force(docs, empty, words, threshold):
    def shingles(text):
        w = re.findall(rb"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [shingles(r[1]) for r in ROWS]
    linked = [[bool(a and b) and len(a & b) >= threshold * len(a | b) - 1e-9 for b in sets] for a in sets]
    want = sorted((lower(r[1]).decode(), len(s), sum(row) - bool(s)) for r, s, row in zip(ROWS, sets, linked))
    got = link_texts(docs, words, threshold).collect()
    assert sorted((lower(r.text).decode(), r.near.n_shingles, r.near.n_links) for r in got) == want
    group = {lower(r.text): r.near.component for r in got}
    for a, row in zip(ROWS, linked):
        assert all(group[lower(a[1])] == group[lower(b[1])] for b, near in zip(ROWS, row) if near)
    assert link_texts(empty).count() == 0


def test_one_of_each_near_group_stays(docs):
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where(F.lower("text").contains(BASE)).where(F.length("text") < 1000).collect()] == [8, 8]


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_match_brute_force(docs, empty, length):
    texts = [(r[1] or "").encode() for r in ROWS]
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        want.append((len(text), len(gone), spans, hashlib.sha256(bytes(b for i, b in enumerate(text) if i not in gone)).hexdigest()))
    got = remove_repeats(docs, length).select("repeats.*").collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(want)
    assert remove_repeats(empty).count() == 0


def test_strings_of_copied_texts_are_hashed_once(spark, monkeypatch):
    hashed, matched = [], repeated_text._matched
    monkeypatch.setattr(repeated_text, "_matched", lambda strings: hashed.append(strings) or matched(strings))
    shared = made_up(150, 10)
    texts = [shared + made_up(100, 11)] * 30 + [shared + made_up(100, 12)]
    got = remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)).collect()
    assert sorted(r.repeats.n_removed == len(r.text) for r in got) == [False] + [True] * 30
    counts = [r["count"] for r in hashed[0].groupBy("mark", "part", "stretch").count().collect()]
    assert counts and set(counts) == {1}


def test_tokens_match_the_reference_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    engine = Tokenizer.from_file(file)
    got = decode_ids(encode_texts(docs, file), file).collect()
    assert all(r.token_ids == engine.encode(r.text or "", add_special_tokens=False).ids and r.decoded == (r.text or "") for r in got)
    assert encode_texts(empty, file).count() == 0
    small = type(codec(file))(file, chunk=1)
    for text in ("a" * 5000, "thequickbrownfox" * 200, " " * 3000 + "x", "!?'s" * 700, made_up(900, 9)):
        assert [i for part in small.encode(text) for i in part] == engine.encode(text, add_special_tokens=False).ids


def test_languages_are_told_apart_within_a_text(docs, empty):
    left, right = ["the old house of the king"] * 40, ["das alte haus und der wald"] * 40
    model = LanguageModel.fit(left + right, ["en"] * 40 + ["de"] * 40, span=6)
    assert model.word_labels("the house of the old king das haus und der alte wald") == ["en"] * 6 + ["de"] * 6
    got = {r.text: r.language for r in label_languages(docs, model).collect()}
    assert all(got[t].lang_pred == "und" and got[t].score == 0 for t in (None, "", " \n\t"))
    assert all(0 <= x.score <= 1 for x in got.values()) and label_languages(empty, model).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies on the site for you.</div>
    <article><h1>Head &amp; line</h1><p>Short.<p>A <b>lon</b>ger text of the day, with more words in it.<br>Next</article>
    <div id="comments"><p>I like the text and the way that it is made for all of us.</p></div><footer>Imprint of the site</footer></body></html>"""
    assert main_text(page) == "Head & line Short. A longer text of the day, with more words in it. Next"
    assert main_text(None) == main_text("") == main_text("<p") * 0 == ""


def test_line_runs(spark, empty):
    run = "a a.\nb b.\nc c."
    rows = [(1, run + "\nd"), (2, "e\n\n" + run), (3, "a a.\nb b."), (None, None), (4, made_up(60, 5)), (5, "x\n" + made_up(60, 5))]
    got = {r.id: (r.text, r.n_lines, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 4, 0), 2: ("e\n", 4, 3), 3: (rows[2][1], 2, 0), None: (None, 0, 0), 4: (rows[4][1], 1, 0), 5: ("x", 2, 1)}
    assert dedup_lines(empty).count() == 0


def test_copied_document_of_two_lines_goes(spark):
    pair, few = made_up(36, 6) + "\n" + made_up(36, 7), made_up(20, 8) + "\n" + made_up(20, 9)
    rows = [(1, pair), (2, pair), (3, "x\n" + pair + "\ny"), (4, few), (5, few)]
    got = {r.id: (r.text, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (pair, 0), 2: ("", 2), 3: ("x\ny", 2), 4: (few, 0), 5: (few, 0)}


def test_quality_counts(docs, empty):
    for r in clean_lines(docs.withColumn("t", F.col("text")), "t").collect():
        text = r.t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if seen[g] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert not (r.kept and r.base_failed)
    assert clean_lines(empty).count() == 0


def test_long_boilerplate_goes_and_a_mention_stays(spark):
    # Both paragraphs are made up for this test.
    notice = f"All rights reserved. {made_up(20, 13)} licensed under {made_up(20, 14)} see our privacy policy and terms of use."
    mention = f"{made_up(40, 15)} the privacy policy {made_up(40, 16)}."
    got = clean_lines(spark.createDataFrame([(1, notice + "\n" + mention)], "doc_id int, text string")).first()
    assert got.clean_text == mention and got.lost > 0.3


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, made_up(20 + i % 9, i), "abcd"[min(3, i % 7)]) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    got = mixed.groupBy("source").agg(F.first("mix.target").alias("target"), F.first("mix.source_size").alias("size"), F.sum(F.expr("mix.size * mix.copies")).alias("taken")).collect()
    assert abs(sum(r.target for r in got) - 1.5 * sum(r["size"] for r in got)) < 1
    assert all(abs(r.taken - r.target) < 0.12 * r.target and r.target <= 2 * r["size"] for r in got)
    assert emit_copies(mix_sources(docs)).columns == docs.columns and mix_sources(empty).count() == 0


def test_shards_are_equal_and_gapless(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    got = shuffle_into_shards(table, 4).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {len(ROWS) // 4} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert got == shuffle_into_shards(table, 4).collect() and shuffle_into_shards(table.where("false"), 4).count() == 0
