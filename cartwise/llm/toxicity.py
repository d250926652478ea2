"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

The classifier is linear over the distinct words of a text and their
beginnings.  Unlabelled text holds toxic documents too, so its loss as
"clean" is corrected by the share of toxic documents (the class prior); the
corrected part of the risk is kept from falling below zero, which is what
stops a flexible model from over-fitting (non-negative positive-unlabelled
learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.joins import stored
from cartwise.llm.text import letter_words

FEATURES = 1 << 18
STEM = 5
MAX_POSITIVE = 2_000
MAX_UNLABELLED = 6_000


def word_features(word: bytes) -> tuple[int, int]:
    """Feature numbers of a word and of its first characters."""
    return (
        xxhash.xxh3_64_intdigest(word) % FEATURES,
        xxhash.xxh3_64_intdigest(b"^" + word.decode()[:STEM].encode()) % FEATURES,
    )


def text_features(text: str | None) -> list[int]:
    return [feature for word in set(letter_words(text)) for feature in word_features(word)]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


class WordWeights(dict):
    """Summed weight of a word's features, remembered for the words seen lately."""

    def __init__(self, weights: np.ndarray, limit: int = 400_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        weight = self[word] = float(sum(self.weights[f] for f in word_features(word)))
        return weight


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, *,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-4, min_positive: int = 3,
) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled logistic risk by Adam.

    Only features that occur in ``min_positive`` positives or more, and more
    often there than in unlabelled text, get a weight.  Without positives every
    text gets the prior as its score.
    """
    prior = min(max(prior, 1e-4), 0.5)
    model = ToxicityModel(np.zeros(FEATURES), float(np.log(prior / (1 - prior))))
    if not positive or not unlabelled:
        return model
    n_pos, n_unl = len(positive), len(unlabelled)
    rows = np.repeat(np.arange(n_pos + n_unl), [len(x) for x in positive + unlabelled])
    cols = np.concatenate(positive + unlabelled).astype(np.int64)
    in_pos = np.bincount(cols[rows < n_pos], minlength=FEATURES)
    in_unl = np.bincount(cols[rows >= n_pos], minlength=FEATURES)
    expected = in_unl * (n_pos / n_unl)
    telling = (in_pos >= min_positive) & (in_pos - expected > 3 * np.sqrt(expected + 1))
    rows, cols = rows[telling[cols]], cols[telling[cols]]
    names, cols = np.unique(cols, return_inverse=True)
    theta = np.append(np.zeros(len(names)), model.bias)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[cols], n_pos + n_unl) + theta[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        rest = as_clean[n_pos:].mean() - prior * as_clean[:n_pos].mean()
        slope_rest = np.concatenate([np.full(n_pos, -prior / n_pos), np.full(n_unl, 1 / n_unl)]) * toxic
        if rest >= 0:
            slope = slope_rest
            slope[:n_pos] += prior * (toxic[:n_pos] - 1) / n_pos
        else:
            slope = -slope_rest
        gradient = np.append(np.bincount(cols, slope[rows], len(names)), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights[names] = theta[:-1]
    model.bias = float(theta[-1])
    return model


def train(
    docs: DataFrame, labels: DataFrame, *, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit on documents (doc_id, text) and labels (doc_id, toxic).

    The fit uses samples of about ``max_positive`` documents labelled toxic and
    ``max_unlabelled`` of all documents, chosen by a hash of the id.  The class
    prior is the labels' share of toxic documents.  Null ids and labels are
    left out; of repeated labels the highest counts.
    """
    labels = stored(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    ))
    n_labels, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_docs = docs.count()
    if not n_toxic or not n_docs:
        return fit([], [], 0.5 / (n_labels + 1))

    def chosen(share: float, seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share))

    positive = labels.where((F.col("toxic") == 1) & chosen(max_positive / n_toxic, 1)).select("doc_id", "toxic")
    marked = docs.select("doc_id", "text").join(F.broadcast(positive), "doc_id", "left")
    features = F.pandas_udf(lambda texts: pd.Series([text_features(text) for text in texts]), "array<int>")
    sample = marked.withColumn("unlabelled", chosen(max_unlabelled / n_docs, 2)).where(
        "toxic = 1 or unlabelled"
    ).select("toxic", "unlabelled", features("text").alias("features")).toArrow().to_pandas()
    return fit(
        list(sample.features[sample.toxic == 1]), list(sample.features[sample.unlabelled.fillna(False)]),
        n_toxic / n_labels,
    )


def toxicity_score(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """Column with the probability (0 to 1) that a text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = WordWeights(shared.value.weights)
        for texts in batches:
            margins = np.array([sum(map(weights.__getitem__, set(letter_words(text)))) for text in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins + shared.value.bias, -30, 30))))

    return score(text)
