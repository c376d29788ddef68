"""Corpus jobs over the tables of a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import round_trip_digests
from tessera.llm.exact_dedup import exact_groups
from tessera.llm.html_text import extract_text
from tessera.llm.jaccard_join import link_texts
from tessera.llm.language_id import label_languages, learn_languages
from tessera.llm.line_dedup import dedup_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.quality_model import learn_quality, score_quality
from tessera.llm.quality_rules import clean_lines
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.sharding import shuffle_into_shards
from tessera.llm.token_links import link_tokens
from tessera.llm.whitening import whiten
from tessera.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents have."""
    return dedup_lines(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, share of text lost by line cleaning, and the verdict for every document."""
    return clean_lines(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost", "clean_text"
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_groups(documents(spark, data_dir))


def bpe_round_trip_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(documents(spark, data_dir), file).select("doc_id", "round_trip.*")


def shards_job(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's place after a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents(spark, data_dir), shards).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicates_job(spark: SparkSession, data_dir: str, words: int = 3, threshold: float = 0.9) -> DataFrame:
    """Every document with the smallest id that its near copies lead to, and the number of its direct partners."""
    linked = link_texts(documents(spark, data_dir), words, threshold).select("doc_id", "near.*")
    first = linked.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return linked.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "n_links")


def repeated_text_job(spark: SparkSession, data_dir: str, length: int = 400) -> DataFrame:
    """What is left of every document without the long strings that occur more than once."""
    cut = remove_repeats(documents(spark, data_dir).select("doc_id", "text"), length)
    return cut.select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", "repeats.kept_sha256", (F.col("repeats.n_bytes") - F.col("repeats.n_removed")).alias("n_kept")
    )


def token_links_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are in the corpus."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_tokens(documents(spark, data_dir).select("doc_id", "text"), *files)


def quality_score_job(spark: SparkSession, data_dir: str, sample: int = 20_000, least: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from at most ``sample`` labelled ones; a fifth of the ids is held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality").where(~held_out & F.col("quality").isNotNull())
    # The sample of labels has a fixed size, so every task can look its documents up in it.
    drawn = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    model = learn_quality(docs.join(F.broadcast(drawn), "doc_id"), sample=sample)
    scored = score_quality(docs, model).select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def whitening_job(spark: SparkSession, data_dir: str, count: int = 16) -> DataFrame:
    """Every usable embedding along the main components of all, each scaled to variance one."""
    white = whiten(spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding"), count=count)
    parts = white.select("vec_id", "white", F.posexplode("white.whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "white.n", F.col("white.deviation").cast("bigint").alias("deviation"), "whitened",
        F.get("white.explained", F.col("at")).alias("explained"), "white.identity_error",
    )
