"""Prepare a corpus for training: from the raw ``documents`` table to token ids, stage by stage.

Every stage takes the documents that the one before kept, and its result is written as Parquet and read
again, so a lost executor costs the work of one stage at most. An empty table stays empty through all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.bpe import encode_texts
from tessera.llm.exact_dedup import drop_copies
from tessera.llm.jaccard_join import keep_one
from tessera.llm.language_id import UNKNOWN, label_languages, learn_languages
from tessera.llm.mixing import emit_copies, mix_sources
from tessera.llm.texts import small_batches
from tessera.session import run_dir, write_table
from tessera.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach; null texts and texts without a letter go.

    A text that scores lower than held-out labelled documents do is in no known language. Without any labelled document
    nothing can be recognized and nothing stays.
    """
    small_batches(spark)
    model = learn_languages(docs)
    labelled = label_languages(docs, model)
    return labelled.where((labelled["language.lang_pred"] != UNKNOWN) & (labelled["language.score"] >= model.least)).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; letter case A to Z doesn't count and null is an empty text."""
    small_batches(spark)
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more; null texts and texts without words stay."""
    small_batches(spark)
    return keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated or thinned so that every source has its target share of words; a null source is one of them."""
    return emit_copies(mix_sources(docs))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, by the byte-level vocabulary in the folder ``TOKENIZER_DIR``; a null text has none."""
    small_batches(spark)
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    out = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{out}/{number}")
    return docs
