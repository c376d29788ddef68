"""Learned and numeric corpus operators, and the pipeline as a whole, on rows made up for these tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.html_text import main_text
from tessera.llm.language_id import label_languages, learn_languages
from tessera.llm.quality_model import forest_rules, learn_quality, score_quality
from tessera.llm.quality_rules import clean_lines
from tessera.llm.queries import shards_job
from tessera.llm.whitening import largest_roots, polynomials, primes_below, whiten
from tests.llm.test_corpus import SCHEMA, made_up

ENGLISH = "the old man and his dog went to this house with a small garden when it was raining all over there".split()
GERMAN = "der alte mann und sein hund gingen zu diesem haus mit einem kleinen garten als es überall geregnet hat".split()


def sentences(words, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [(2 * i + k, sentences(words, 30, 2 * i + k), lang) for i in range(120) for k, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")])]
    rows += [(1000 + i, rows[0][1], "en") for i in range(300)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)


def test_languages_of_held_out_documents(spark, two_languages):
    model = learn_languages(two_languages.where("doc_id % 3 <> 1"), per_language=40)
    got = label_languages(two_languages.where("doc_id % 3 = 1"), model).collect()
    assert len(got) > 70 and all(r.language.lang_pred == r.lang and r.language.score >= model.least for r in got)
    others = ["Привет, это русский текст о погоде", "这是一个关于天气的中文文本", "xkqz wvbn qwrt zzxp plkj"]
    assert 0 < model.least < 1 and all(score < model.least for _, score in model.label(others))
    long = sentences(GERMAN, 60_000, 1)
    assert len(long) > 2 * (1 << 17) and next(iter(model.label([long])))[0] == "de"


def test_pipeline_keeps_one_of_each_document(spark, two_languages, tmp_path):
    near = two_languages.where("doc_id = 4").first().text
    odd = [(5001, None, "en"), (5002, "", "de"), (5003, "12 34 !!", None), (5004, "Привет, это русский текст о погоде", None), (5005, near.upper(), None)]
    long = sentences(ENGLISH, 200, 99)
    odd += [(6000, long, "en"), (6001, long + " the", "en"), (6002, long + " dog", None)]
    docs = two_languages.unionByName(spark.createDataFrame(odd, two_languages.schema)).withColumn("source", F.lit("web"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in got}
    # Every document of the two languages stays once: the largest id of exact copies, the smallest of near ones.
    assert ids == ({*range(1, 240)} - {4}) | {1299, 5005, 6000}
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in got)


def test_pipeline_of_an_empty_table(spark, two_languages, tmp_path):
    two_languages.where("false").withColumn("source", F.lit("web")).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    good = [(i, made_up(rng.randint(20, 90), i), 1) for i in range(300)]
    bad = [(1000 + i, " ".join(w + rng.choice(["#", "$$", "%"]) for w in made_up(rng.randint(20, 90), i).split()), 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int").repartition(3)
    model = learn_quality(rows.where("doc_id % 4 > 0"), trees=6, depth=2)
    got = score_quality(rows.where("doc_id % 4 = 0"), model).collect()
    assert model.rules and all((r.quality_score > 0.5) == (r.quality == 1) for r in got)
    odd = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (3, made_up(20_000), 0.0)], "stats int, text string, quality_score double")
    scored = {r.stats: r.quality_score for r in score_quality(odd, model).collect()}
    assert scored[1] == scored[2] and all(0 <= s <= 1 for s in scored.values())
    assert score_quality(odd.where("false"), model).count() == 0
    assert learn_quality(rows.where("false")).intercept == 0 and not learn_quality(rows.where("quality = 1")).rules


def test_rules_are_the_paths_of_a_tree():
    class Tree:
        toDebugString = """Tree
  If (feature 0 <= 3.5)
   If (feature 0 <= 1.0)
    Predict: 0.0
   Else (feature 0 > 1.0)
    Predict: 1.0
  Else (feature 0 > 3.5)
   Predict: 1.0
"""

    low, middle, high = (0, "<=", 3.5), ((0, "<=", 3.5), (0, ">", 1.0)), (0, ">", 3.5)
    assert {r.conditions for r in forest_rules([Tree()])} == {(low,), ((0, "<=", 1.0),), middle, (high,)}


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).round(3)
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 1.0) for i in range(50)]
    odd = [(1, None, 0.0), (2, [1.0, None] * 3, 0.0), (3, [float("nan")] * 6, 0.0), (4, [float("inf")] + [0.0] * 5, 0.0), (5, [1.0], 0.0), (6, [], 0.0)]
    table = spark.createDataFrame(rows + odd, "n int, embedding array<double>, white double").repartition(3)
    got = {r.n: r.white for r in whiten(table, count=4).collect()}
    x = np.floor(64 * vectors)
    different = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(different.T, bias=True))
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    want = (x - different.mean(0)) @ turn / np.sqrt(values)
    have = np.array([got[i].whitened for i in range(300)])
    assert len(got) == 350 and all(w.n == len(different) and w.identity_error < 1e-9 for w in got.values())
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-9) and got[900].whitened == got[0].whitened
    assert np.allclose(got[0].explained, values / np.cov(different.T, bias=True).trace())
    n, total = len(different), different.sum(0)
    assert all(int(got[i].deviation) == int(((n * x[i] - total) ** 2).sum()) for i in range(300))
    assert whiten(table.where("false")).count() == 0 and whiten(table.where("n >= 900")).first().white.whitened == []


def test_repeated_roots_and_zero_pivots():
    # The matrix has eigenvalues 5, 5, 2 and 0; its first column has a zero below the diagonal.
    matrix = np.array([[5, 0, 0, 0], [0, 1, 0, 1], [0, 0, 5, 0], [0, 1, 0, 1]])
    primes = np.array(primes_below(1000, 3))
    found = polynomials(np.stack([matrix % p for p in primes]), primes)
    want = [0, -50, 45, -12, 1]
    assert (found == np.array([[c % p for c in want] for p in primes])).all()
    assert largest_roots(want, 4, 10) == [5 << 10, 5 << 10, 2 << 10]


ARTICLE = "<body><nav><a>Home</a></nav><article><h1>Head</h1><p>A paragraph with more than five words in it.</p>{}</article></body>"


@pytest.mark.parametrize("block,text", [
    ("<ul><li><a href='x'>Paris</a></li><li><a>Rome</a></li></ul>", "Paris Rome"),
    ("<div class='article-header'><h1>Title</h1></div>", "Title"),
    ("<section id='related-work'><p>Other work.</p></section>", "Other work."),
    ("<div class='related'><a>More stories like this one</a></div>", ""),
    ("<div class='cookie-notice'>We use cookies.</div>", ""),
    ("<div id='comments'><p>I like the text and the way that it is made.</p></div>", ""),
])
def test_parts_of_an_article(block, text):
    assert main_text(ARTICLE.format(block)) == f"Head A paragraph with more than five words in it. {text}".strip()


def test_page_in_a_language_without_known_stop_words():
    page = "<body><div class=menu><a>Дом</a></div><h1>Погода</h1><p>Сегодня в городе очень хорошая погода, и люди гуляют весь день.</p><footer>низ</footer></body>"
    assert main_text(page) == "Погода Сегодня в городе очень хорошая погода, и люди гуляют весь день."


def test_base_counts_of_quality_rules(spark):
    text = "a# b\n\na# b\n c$%\na# b\n" + made_up(60, 1)
    row = clean_lines(spark.createDataFrame([(1, text), (2, "one two"), (3, "x y z " * 30)], "doc_id int, text string")).collect()
    got = {r.doc_id: r for r in row}
    assert (got[1].n_symbols, got[1].n_dup_lines, got[1].base_failed) == (5, 2, False)
    assert got[2].base_failed and got[3].base_failed and got[3].n_repeat_words == 90


def test_shard_rows_describe_their_documents(spark, tmp_path):
    texts = [None, "", "é", "plain"] * 100
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = shards_job(spark, str(tmp_path), 4).collect()
    sizes = [16, 16, 18, 21]
    assert all(r.size == sizes[r.doc_id % 4] and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in got)
    # A uniform shuffle puts about half of the first ids into each half of the shards.
    counts = [sum(r.shard == s and r.doc_id < 200 for r in got) for s in range(4)]
    assert sum(counts) == 200 and all(30 <= c <= 70 for c in counts)
