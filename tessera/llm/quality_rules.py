"""Clean documents line by line and reject those that lose too much of their text.

Every line is judged by itself: shouted lines, navigation bars and symbol litter, lines that end
without punctuation, and legal or site boilerplate fail. A document is kept when the lines that pass
still hold enough of its text. All rules are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SPACE, chars_outside, words

SYMBOLS = "#*$%&|<>"
#: A line is boilerplate if it has a phrase for every so many words; a long paragraph may mention one in passing.
WORDS_A_PHRASE = 40
#: Phrases of site and licence boilerplate, matched anywhere in a line without regard to case.
BOILERPLATE = r"(?i)all rights reserved|cookie policy|privacy policy|terms of (use|service)|licensed under|javascript is disabled|subscribe to our|click here|sign up for"
#: Characters that may end a sentence, with closing quotes and brackets after them.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"


def _symbol_count(text: Column) -> Column:
    return F.length(text).cast("bigint") - chars_outside(text, SYMBOLS)


def _failed_line(line: Column, short: int) -> Column:
    spaces = F.length(line) - F.length(F.translate(line, SPACE, "")) + 1
    shouted = (line == F.upper(line)) & (line != F.lower(line)) & (spaces > 2)
    littered = _symbol_count(line) > F.greatest(F.lit(2.0), 0.25 * spaces)
    return shouted | littered | ((spaces < short) & ~line.rlike(SENTENCE_END)) | (F.regexp_count(line, F.lit(BOILERPLATE)) * WORDS_A_PHRASE > spaces)


def repeated_words(word_list: str) -> list[tuple[str, Column]]:
    """Steps of named columns; the last, ``_repeat``, counts the words of array column ``word_list``
    that lie in three-word windows found twice or more."""
    w = F.col(word_list)
    windows = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    g, s, r = F.col("_windows"), F.col("_sorted"), F.col("_found")
    same = lambda x, i: F.coalesce(F.get(s, i)["window"] == x["window"], F.lit(False))
    return [
        ("_windows", F.slice(windows, 1, F.greatest(F.size(w) - 2, F.lit(0)))),
        ("_sorted", F.when(F.size(F.array_distinct(g)) < F.size(g), F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("window"), i.alias("at")))))),
        ("_found", F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))),
        ("_repeat", F.coalesce(F.size(F.array_distinct(F.flatten(F.transform(r, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))), F.lit(0)).cast("bigint")),
    ]


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", max_lost: float = 0.5, short: int = 8) -> DataFrame:
    """One row per document: base counts, the cleaned text and the verdict.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word windows),
    ``lost`` (share of the text's characters in failed lines), ``kept`` and ``clean_text``. A document is kept
    unless its base failed or it lost more than ``max_lost``. Lines under ``short`` words must end a
    sentence. Null text counts as empty; empty texts have base counts of 0 and are not kept.
    Repeated rows and null ids get a row each. Other input columns are ignored.
    """
    t = F.col("_text")
    has_word = lambda line: F.length(F.translate(line, SPACE, "")) > 0
    out = docs.select(F.col(id_col), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    out = out.withColumns({"_words": words(t), "_lines": F.filter(F.split(t, "\n"), has_word)})
    for name, column in repeated_words("_words"):
        out = out.withColumn(name, column)
    lines = F.col("_lines")
    out = out.withColumn("_kept_lines", F.filter(lines, lambda line: ~_failed_line(line, short)))
    total = F.greatest(chars_outside(t, "\n"), F.lit(1))
    counts = {
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": chars_outside(t, SPACE),
        "n_symbols": _symbol_count(t),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": F.col("_repeat"),
        "clean_text": F.array_join("_kept_lines", "\n"),
    }
    out = out.select(id_col, total.alias("_total"), *(c.alias(n) for n, c in counts.items()))
    out = out.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    out = out.withColumn("lost", 1 - chars_outside(F.col("clean_text"), "\n") / F.col("_total"))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)).drop("_total")
