"""Score the quality of texts with a sparse ensemble of rules that compiles to column expressions.

A small random forest is grown on statistics of labelled texts. Every path from a root to a node is a rule, a
conjunction of limits on statistics. A lasso logistic regression over all rules keeps those few that matter, and
their weighted sum is a plain expression: scoring runs no Python and no model code.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SPACE, chars_outside, words
from tessera.session import shared_dir

CAPITALS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
SYMBOLS = "#*$%&|<>{}[]()=_~^/\\@+"
#: One condition of a rule as the forest describes it.
CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used and wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def text_statistics(text: Column | str) -> Column:
    """An array of numbers about a whole text, zero wherever a null or empty text has nothing to count."""

    def numbers(t: Column) -> Column:
        content, length, n = t["content"], F.length(t["content"]), F.size(t["words"])
        share = lambda characters: (length - chars_outside(content, characters)) / F.greatest(length, F.lit(1))
        stats = [
            n,
            chars_outside(content, SPACE) / F.greatest(n, F.lit(1)),
            F.size(F.array_distinct(t["words"])) / F.greatest(n, F.lit(1)),
            F.size(F.array_distinct(t["lines"])) / F.size(t["lines"]),
            n / F.size(t["lines"]),
            share(CAPITALS),
            share(DIGITS),
            share(SYMBOLS),
            share("!?"),
            share(".,;:"),
        ]
        return F.array(*[s.cast("double") for s in stats])

    content = F.coalesce(text, F.lit(""))
    return _with(F.struct(content.alias("content"), words(content).alias("words"), F.split(content, "\n").alias("lines")), numbers)


class Rule(NamedTuple):
    """A conjunction of ``conditions`` (place of the statistic, ``<=`` or ``>``, limit) and its ``weight`` in the score."""

    conditions: tuple[tuple[int, str, float], ...]
    weight: float = 0.0

    def holds(self, stats: Column) -> Column:
        out = F.lit(True)
        for at, sign, limit in self.conditions:
            value = stats[at]
            out = out & (value <= limit if sign == "<=" else value > limit)
        return out


def forest_rules(trees: list) -> list[Rule]:
    """Every different path from a root to a node of some fitted trees, nested limits reduced to the tightest."""
    found = set()
    for tree in trees:
        path: list[tuple[int, str, float]] = []
        for indent, at, sign, limit in CONDITION.findall(tree.toDebugString):
            # Each level of the tree is indented by one more blank, the root's conditions by two.
            path = path[: len(indent) - 2] + [(int(at), sign, float(limit))]
            tight: dict[tuple[int, str], float] = {}
            for place, way, value in path:
                pick = min if way == "<=" else max
                tight[place, way] = pick(value, tight.get((place, way), value))
            found.add(tuple(sorted((place, way, value) for (place, way), value in tight.items())))
    return [Rule(conditions) for conditions in sorted(found)]


class QualityModel(NamedTuple):
    """The rules that the lasso kept and the score's intercept."""

    rules: list[Rule]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Probability of good quality of a text, 0 to 1."""

        def total(stats: Column) -> Column:
            return sum((F.when(rule.holds(stats), rule.weight).otherwise(0.0) for rule in self.rules), F.lit(self.intercept))

        return 1 / (1 + F.exp(-_with(text_statistics(text), total)))


def learn_quality(
    labelled: DataFrame, text: str = "text", quality: str = "quality", sample: int = 20_000, trees: int = 24, depth: int = 4, penalty: float = 0.0003, seed: int = 7
) -> QualityModel:
    """A rule ensemble from labelled texts (``quality`` 1 for good and 0 for bad).

    At most ``sample`` rows are used, those whose texts have the lowest hashes. Rows without a label are left out. Without
    rows of both kinds the model has no rules and gives every text the same score, 0.5 without any row.
    """
    shared_dir(labelled.sparkSession)
    rows = labelled.where(F.col(quality).isin(0, 1)).select(F.col(text).alias("text"), F.col(quality).cast("double").alias("label"))
    rows = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53))
    # Statistics are taken of a few more rows than needed, so that only numbers have to be sorted.
    near = min(1.0, 1.2 * sample / max(1, rows.count()))
    drawn = rows.where(F.col("draw") <= near).select("label", text_statistics("text").alias("stats"), "draw").orderBy("draw", "label", "stats").limit(sample)
    drawn = drawn.select("label", "stats", array_to_vector("stats").alias("features")).checkpoint()
    kinds = drawn.groupBy("label").count().count()
    if kinds < 2:
        return QualityModel([], 0.0 if kinds == 0 else 4.0 * (2 * drawn.first().label - 1))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed).fit(drawn)
    rules = forest_rules(forest.trees)
    flags = F.array(*[r.holds(F.col("stats")).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    fitted = lasso.fit(drawn.select("label", array_to_vector(flags).alias("features")).checkpoint())
    weights = fitted.coefficients.toArray().tolist()
    return QualityModel([Rule(r.conditions, w) for r, w in zip(rules, weights) if w], fitted.intercept)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1, higher for better texts.

    Null texts score as empty ones. Rows, ids and other columns stay as they are, except one that is itself named
    ``quality_score``; an empty table stays empty.
    """
    return docs.withColumn("quality_score", model.score(text))
