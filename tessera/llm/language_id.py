"""Label the language of every word with a linear-chain conditional random field.

A word's features are its first and last letters, its letter trigrams and the word itself (as a
lexicon learned from the sample). Learned transitions tie neighbouring words, so the labels of mixed
texts change where the language does. A document gets the label with the largest mean marginal
probability over its words, from one forward and one backward pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.wordhash import range_hashes

UNKNOWN = "und"
TABLE_BITS = 18
#: Text that is labelled at once, in characters; longer texts are labelled in stretches of this size.
STRETCH = 1 << 17
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_ANY_LETTER = re.compile(r"[^\W\d_]")


def _bucket(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class Words:
    """The words (runs of letters) of some texts with their feature numbers.

    ``text`` holds each word's text number; ``letters`` the trigram features of all letters, from
    ``first`` on for each word; ``whole`` three more features per word.
    """

    def __init__(self, texts: list[str]) -> None:
        parts = [t.lower().encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" " + b"  ".join(parts) + b"   ", np.uint8)
        letter = _LETTER[data]
        edges = np.diff(letter.astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        wide = np.where(letter, data, 32).astype(np.uint64)
        three = np.zeros(len(data), np.uint64)
        three[1:-1] = wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]
        self.text = np.searchsorted(np.cumsum([len(p) + 2 for p in parts]), starts, "right")
        self.letters = _bucket(three[letter], 1 << 40)
        self.first = np.cumsum(ends - starts) - (ends - starts)
        self.whole = np.stack([_bucket(three[starts + 1], 2 << 40), _bucket(three[ends - 2], 3 << 40), _bucket(range_hashes(data, starts, ends), 5)])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The summed feature weights per word and label."""
        if not len(self.first):
            return np.zeros((0, weights.shape[1]), weights.dtype)
        return np.add.reduceat(weights[self.letters], self.first, axis=0) + weights[self.whole].sum(0)


def marginals(scores: np.ndarray, new: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected transition counts.

    ``scores`` are the words' label scores in order, ``new`` is true at the first word of each text and ``links`` holds
    the transition scores. The chain is cut into equal blocks that advance together; a block's
    product of transitions carries the state into the next.
    """
    n, k = scores.shape
    steps = max(1, int(np.sqrt(n) / 2))
    blocks = -(-n // steps)
    e = np.ones((blocks * steps, k))
    e[:n] = np.exp(scores - scores.max(1, keepdims=True))
    fresh = np.ones(blocks * steps, bool)
    fresh[:n] = new
    e, fresh = e.reshape(blocks, steps, k), fresh.reshape(blocks, steps)
    move, restart = np.exp(links), np.full((k, k), 1.0 / k)

    def step(state: np.ndarray, at: int) -> np.ndarray:
        """Row vectors ``state`` (blocks, rows, k) carried over one transition and word."""
        out = np.where(fresh[:, at, None, None], state @ restart, state @ move) * e[:, at, None, :]
        return out / out.sum(axis=(1, 2), keepdims=True)

    product = np.broadcast_to(np.eye(k), (blocks, k, k))
    for at in range(steps):
        product = step(product, at)
    ahead, back = np.full((blocks, k), 1.0 / k), np.full((blocks, k), 1.0 / k)
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ product[b - 1]
        ahead[b] /= ahead[b].sum()
    for b in range(blocks - 2, -1, -1):
        back[b] = product[b + 1] @ back[b + 1]
        back[b] /= back[b].sum()
    forward, pairs = np.empty((steps, blocks, k)), np.zeros((k, k))
    state = ahead[:, None, :]
    for at in range(steps):
        state = step(state, at)
        forward[at] = state[:, 0]
    out = np.empty((steps, blocks, k))
    for at in range(steps - 1, -1, -1):
        both = forward[at] * back
        out[at] = both / both.sum(1, keepdims=True)
        seen = e[:, at] * back
        before = forward[at - 1] if at else ahead
        joint = before[:, :, None] * move * seen[:, None, :]
        inside = ~fresh[:, at]
        pairs += (joint[inside] / joint[inside].sum(axis=(1, 2), keepdims=True)).sum(0)
        back = np.where(fresh[:, at, None], seen @ restart.T, seen @ move.T)
        back /= back.sum(1, keepdims=True)
    return out.transpose(1, 0, 2).reshape(-1, k)[:n], pairs


class LanguageModel:
    """Feature weights, transition scores and label names.

    ``known`` marks the letter trigrams that the sample held, and ``least`` is the score below which a text is in none of
    the languages.
    """

    def __init__(self, labels: list[str], weights: np.ndarray, links: np.ndarray, known: np.ndarray | None = None) -> None:
        self.labels, self.weights, self.links, self.least = labels, weights, links, 0.0
        self.known = np.ones(len(weights), np.float32) if known is None else known

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], passes: int = 12, rate: float = 0.5, span: int = 40, seed: int = 5) -> LanguageModel:
        """Maximize the likelihood of the word labels with adaptive gradient steps.

        The sample's texts are cut into spans of about ``span`` words whose order is mixed, so the model
        sees changes of language as often as that.
        """
        labels = sorted(set(langs))
        rng = np.random.default_rng(seed)
        spans = []
        for text, lang in zip(texts, langs):
            words = text.split()
            at = 0
            while at < len(words):
                end = at + int(rng.geometric(1 / span))
                spans.append((" ".join(words[at:end]), labels.index(lang)))
                at = end
        spans = [spans[i] for i in rng.permutation(len(spans))]
        k = len(labels)
        weights, links = np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k))
        words = Words([t for t, _ in spans])
        truth = np.array([label for _, label in spans], int)[words.text]
        if not len(truth):
            return cls(labels, weights, links)
        new = np.zeros(len(truth), bool)
        new[0] = True
        seen = np.zeros((k, k))
        np.add.at(seen, (truth[:-1], truth[1:]), 1)
        size = np.diff(np.append(words.first, len(words.letters)))
        past, past_links = np.full(weights.shape, 1e-6), np.full((k, k), 1e-6)
        for _ in range(passes):
            chance, pairs = marginals(words.scores(weights), new, links)
            chance[np.arange(len(truth)), truth] -= 1
            for label in range(k):
                g = chance[:, label]
                slope = np.bincount(words.letters, np.repeat(g, size), 1 << TABLE_BITS)
                for ids in words.whole:
                    slope += np.bincount(ids, g, 1 << TABLE_BITS)
                past[:, label] += slope**2
                weights[:, label] -= (rate * slope / np.sqrt(past[:, label])).astype(np.float32)
            slope = pairs - seen
            past_links += slope**2
            links -= rate * slope / np.sqrt(past_links)
        return cls(labels, weights, links, (np.bincount(words.letters, minlength=1 << TABLE_BITS) > 0).astype(np.float32))

    def word_labels(self, text: str) -> list[str]:
        """The most probable label of every word of one text."""
        words = Words([text])
        if not len(words.text):
            return []
        new = np.arange(len(words.text)) == 0
        return [self.labels[i] for i in marginals(words.scores(self.weights), new, self.links)[0].argmax(1)]

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The label and its score for every text; ``und`` and 0 without a letter.

        The score is the label's mean probability times the share of letter trigrams that the sample held. Probabilities alone
        say little about a text in a language that was not learned, since they always sum to one.
        """
        total = np.zeros((len(texts), len(self.labels)))
        count, letters, known = np.zeros((3, len(texts)))

        def add(parts: list[str], owners: list[int]) -> None:
            words = Words(parts)
            if len(words.text):
                new = np.diff(words.text, prepend=-1) != 0
                chance, _ = marginals(words.scores(self.weights), new, self.links)
                firsts = np.flatnonzero(new)
                at = np.array(owners)[words.text[firsts]]
                np.add.at(total, at, np.add.reduceat(chance, firsts, axis=0))
                np.add.at(count, at, np.diff(np.append(firsts, len(new))))
                ends = np.append(words.first[firsts], len(words.letters))
                np.add.at(letters, at, np.diff(ends))
                np.add.at(known, at, np.add.reduceat(self.known[words.letters], ends[:-1]))

        parts, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), STRETCH):
                parts.append(text[at : at + STRETCH])
                owners.append(i)
                size += len(parts[-1])
                if size >= STRETCH:
                    add(parts, owners)
                    parts, owners, size = [], [], 0
        if parts:
            add(parts, owners)
        for text, sums, n, share in zip(texts, total, count, known / np.maximum(letters, 1)):
            if not n or not _ANY_LETTER.search(text):
                yield UNKNOWN, 0.0
            else:
                yield self.labels[int(sums.argmax())], float(min(1.0, sums.max() / n * share))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 250) -> LanguageModel:
    """A model from at most ``per_language`` different whole texts of each language, those with the lowest hashes.

    The sample is the only part of the rows that reaches the driver. Rows without text or language are left out. A fifth of the
    sample is kept from the fit: four fifths of the lowest score that a right label got there become the model's ``least``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash")).dropna()
    lowest = Window.partitionBy("lang").orderBy("hash")
    drawn = rows.select("lang", "hash").distinct().withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= per_language)
    sample = rows.join(F.broadcast(drawn), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).toPandas().sort_values(["lang", "place"])
    apart = (sample["place"] % 5 == 0).to_numpy()
    model = LanguageModel.fit(sample["text"][~apart].tolist(), sample["lang"][~apart].tolist())
    if model.labels:
        scores = [score for (label, score), lang in zip(model.label(sample["text"][apart].tolist()), sample["lang"][apart]) if label == lang]
        model.least = 0.8 * min(scores, default=0.0)
    return model


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``language``: ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if the model has no label. Rows, ids and other
    columns stay as they are, except one that is itself named ``language``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = shared.value
        labels = found.label(texts.tolist()) if found.labels else [(UNKNOWN, 0.0)] * len(texts)
        return pd.DataFrame(labels, columns=["lang_pred", "score"])

    return docs.withColumn("language", predict(F.col(text)))
