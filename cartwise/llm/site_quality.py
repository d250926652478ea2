"""Document quality from a classifier and the record of the document's site.

A logistic regression over text shares gives each document's own evidence.
Sites add what is known of their other documents: the mean probability per
host is shrunk toward the global mean, and the mean per section of a host
toward the host's, the more so the fewer documents it rests on.  The strength
of the shrinkage is estimated from how much the group means really differ.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.joins import observed, sized, stored
from cartwise.llm.text import SPACES, WordHasher

EPSILON = 1e-4

# Characters whose shares of a text tell prose from junk.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbols": b"#*$%&<>=~^_\\@{}[]",
    "bars": b"|",
    "shouts": b"!?",
    "stops": b".,;:",
    "digits": b"0123456789",
    "spaces": SPACES,
}
SHARES = [*KINDS, "distinct", "length"]
N_KINDS = len(KINDS) + 2
# Kind 0: later bytes of a character; 1: other characters; then the kinds above.
BYTE_KIND = np.array([
    0 if 128 <= byte < 192 else next((i for i, kind in enumerate(KINDS.values(), 2) if byte in kind), 1)
    for byte in range(256)
])


def text_shares(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """For each text the values named in ``SHARES``; null and empty texts have only zeros."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.bincount(rows * N_KINDS + BYTE_KIND[data], minlength=len(texts) * N_KINDS).reshape(-1, N_KINDS)
    size = counts[:, 1:].sum(axis=1)
    hashes, bounds = hasher.hash(texts)
    distinct = np.array([len(set(hashes[a:b].tolist())) for a, b in zip(bounds, bounds[1:])], float)
    return np.column_stack([
        counts[:, 2:] / np.maximum(size, 1)[:, None],
        distinct / np.maximum(np.diff(bounds), 1),
        np.log10(np.maximum(size, 1)) / 5,
    ])


def with_shares(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_shares``, the array of text shares."""

    @F.pandas_udf("array<double>")
    def shares(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in batches:
            parts = [texts.iloc[i:i + 1000] for i in range(0, len(texts), 1000)]
            yield pd.Series([row for part in parts for row in text_shares(pa.array(part, pa.string()), hasher)])

    return docs.withColumn("_shares", shares(F.col(text_col).cast("string")))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1 - EPSILON))
    return F.log(p / (1 - p))


def fit_evidence(examples: DataFrame, labels: DataFrame) -> list[float]:
    """Intercept and weights for the log odds of good quality, from text shares alone.

    ``examples`` has doc_id and _shares, ``labels`` doc_id and quality.  Null
    labels are left out, of repeated ones the lowest counts.  If the labels are
    missing or all alike, every text gets the same evidence.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.min("quality").cast("double").alias("label")
    )
    examples = stored(examples.join(known, F.col("doc_id") == F.col("_id")).select(
        "label", array_to_vector("_shares").alias("features")
    ))
    n, good = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return [math.log((good + 1) / (n - good + 1))] + [0.0] * len(SHARES)
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(examples)
    return [float(model.intercept), *map(float, model.coefficients)]


def evidence_of(weights: list[float]) -> Column:
    """Log odds of good quality for ``_shares``."""
    terms = [F.lit(weight) * F.get("_shares", F.lit(i)) for i, weight in enumerate(weights[1:])]
    return functools.reduce(operator.add, terms, F.lit(weights[0]))


def _strength(groups: DataFrame, mean: Column, parent: Column) -> float:
    """Number of documents at which a group's own mean weighs as much as its parent's.

    Method of moments: the spread of group means beyond what chance gives.
    """
    chance = parent * (1 - parent)
    row = groups.agg(
        F.sum(chance), F.sum(F.col("n") * (mean - parent) ** 2 - chance), F.sum("n")
    ).first()
    noise, excess, n = (float(v or 0) for v in row)
    return min(1e6, max(1.0, noise * n / (excess * groups.count()))) if excess > 0 else 1e6


def site_posteriors(scored: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good documents per host and section, and the global mean.

    ``scored`` has the columns host, section and p.  Sums per group are formed
    before the shuffle, so one large host costs no more than a small one.
    """
    sections = stored(scored.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    total, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = (good or 0.0) / (total or 1)
    hosts = stored(sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
    k = _strength(hosts, F.col("good") / F.col("n"), F.lit(overall))
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("good") + k * overall) / (F.col("n") + k)).alias("host_p"))
    nested = stored(sections.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"))
    k = _strength(nested, F.col("good") / F.col("n"), F.col("host_p"))
    section_p = (F.col("good") + k * F.col("host_p")) / (F.col("n") + k)
    return nested.select("host", "section", "host_p", section_p.alias("section_p")), overall


def judge_quality(
    docs: DataFrame, labels: DataFrame, *, host_col: str = "source", section_col: str = "lang",
    min_quality: float = 0.5,
) -> DataFrame:
    """Add evidence, host_p, section_p, quality (0 to 1) and kept to each document.

    The quality is the document's log odds moved by how far its section's
    posterior lies from the global mean.  Null hosts and sections form groups
    of their own; null and empty texts are judged by their length of 0.
    """
    described = stored(with_shares(docs, "text").select(
        "doc_id", F.col(host_col).alias("host"), F.col(section_col).alias("section"), "_shares"
    ))
    evidence = evidence_of(fit_evidence(described, labels))
    posteriors, overall = site_posteriors(described.select("host", "section", (1 / (1 + F.exp(-evidence))).alias("p")))
    own = with_shares(docs, "text").withColumn("evidence", evidence).drop("_shares")
    sites = sized(posteriors.select(
        F.col("host").alias("_host"), F.col("section").alias("_section"), "host_p", "section_p"
    ))
    placed = own.join(
        sites, F.col(host_col).eqNullSafe(F.col("_host")) & F.col(section_col).eqNullSafe(F.col("_section")), "left"
    ).drop("_host", "_section")
    odds = F.col("evidence") + _logit(F.col("section_p")) - _logit(F.lit(overall))
    quality = 1 / (1 + F.exp(-odds))
    judged = placed.withColumn("quality", quality).withColumn("kept", F.col("quality") >= min_quality)
    return observed(judged, "document quality")
