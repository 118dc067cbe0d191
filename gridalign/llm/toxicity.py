"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its lower-cased character n-grams, hashed to buckets. Each bucket's value is
the log ratio of its share among toxic and among other texts, and a logistic regression learns one
weight for each of the buckets that tell most of toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
MAX_PER_CLASS = 4000  # labelled texts of each class that the model is fitted on
MAX_FEATURES = 1000  # n-gram buckets that keep a weight
MIN_TEXTS = 3  # buckets seen in fewer training texts are noise
PIECE_CHARS = 1 << 20
_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63]
    + [0x2545F4914F6CDD1D],
    np.uint64,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket (most are 0) and the intercept."""

    weights: np.ndarray
    intercept: float

    @cached_property
    def used(self) -> np.ndarray:
        return self.weights != 0


def gram_buckets(text: str, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct n-gram buckets of a whole text; with ``wanted``, only those it marks."""
    padded = f" {text.lower()} "
    found = []
    for at in range(0, len(padded), PIECE_CHARS):
        piece = padded[at : at + PIECE_CHARS + max(ORDERS) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sums = codes * _FACTORS[0]
        for order in range(2, max(ORDERS) + 1):
            sums = sums[:-1] + codes[order - 1 :] * _FACTORS[order - 1]
            if order in ORDERS:
                mixed = (sums ^ (sums >> np.uint64(29))) * (_FACTORS[0] + np.uint64(2 * order))
                buckets = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
                found.append(buckets if wanted is None else buckets[wanted[buckets]])
    return np.unique(np.concatenate(found))


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit on texts labelled 0 or 1. With one class only, every text gets that class's smoothed share."""
    size = 1 << BUCKET_BITS
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(size, np.float32), prior)
    sets = [gram_buckets(t) for t in texts]
    toxic, other = np.zeros(size), np.zeros(size)
    for found, label in zip(sets, labels):
        (toxic if label else other)[found] += 1
    ratio = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((other + 0.5) / ((1 - labels).sum() + 1))
    telling = np.abs(ratio) * np.sqrt(toxic + other)
    # N-grams of harmless texts say little, and a long text has many of them.
    telling[(toxic + other < MIN_TEXTS) | (ratio < 0)] = 0
    kept = np.sort(np.argsort(-telling, kind="stable")[:MAX_FEATURES])
    kept = kept[telling[kept] > 0]
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    columns = [place[x][place[x] >= 0] for x in sets]
    rows = np.repeat(np.arange(len(sets)), [len(c) for c in columns])
    weights, intercept = _logistic(rows, np.concatenate(columns), ratio[kept], labels, prior)
    full = np.zeros(size, np.float32)
    full[kept] = weights * ratio[kept]
    return ToxicityModel(full, intercept)


def _logistic(
    rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, intercept: float
) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on sparse features worth ``scale[column]``, by Adam steps over all rows."""
    values = scale[columns]
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    at = np.append(np.zeros(len(scale)), intercept)
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, 301):
        z = at[-1] + np.bincount(rows, values * at[:-1][columns], len(labels))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) * share
        slope = np.append(np.bincount(columns, values * error[rows], len(scale)) + 1e-4 * at[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at = at - 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return at[:-1], float(at[-1])


def score(model: ToxicityModel, text: str | None) -> float:
    """Probability that the whole text is toxic; a missing text counts as empty."""
    z = model.intercept + float(model.weights[gram_buckets(text or "", model.used)].sum())
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Fit on ``labels.toxic`` of the documents that ``learn_from`` admits, a bounded sample of them.

    The sample is fitted in one task; only the kept weights come back.
    """
    sample = labelled_sample(docs, labels, "toxic", learn_from, max_per_class)

    def fit_sample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        model = fit(group["text"].tolist(), group["label"].to_numpy(np.int64))
        kept = np.flatnonzero(model.weights)
        return pd.DataFrame({"bucket": np.append(kept, -1), "weight": np.append(model.weights[kept], model.intercept)})

    found = sample.groupBy(F.lit("all")).applyInPandas(fit_sample, "bucket int, weight double").collect()
    weights, intercept = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    for bucket, weight in found:
        if bucket < 0:
            intercept = weight
        else:
            weights[bucket] = weight
    return ToxicityModel(weights, intercept)


def score_column(model: ToxicityModel, text: Column) -> Column:
    """``text``'s toxicity from 0 to 1 as a column."""
    kept = np.flatnonzero(model.weights)
    sparse = (kept, model.weights[kept], model.intercept)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[sparse[0]] = sparse[1]
        local = ToxicityModel(weights, sparse[2])
        for texts in batches:
            yield pd.Series([score(local, t) for t in texts], dtype=float)

    return scored(text)
