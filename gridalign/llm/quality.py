"""Quality by compression: which of two dictionaries does a text compress better with?

One zstandard dictionary is built from texts labelled good and one from texts labelled bad. The
difference of a text's two compressed sizes, divided by the larger, is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample

BLOCK_BYTES = 2048  # compressed one by one, so that the dictionary matters in long texts too
DICTIONARY_BYTES = 1 << 16
MAX_PER_CLASS = 3000  # labelled texts of each class that the dictionaries and the calibration use


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad texts, and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; from too few texts to train on, the texts themselves."""
    blocks = [b for text in texts for b in _blocks(text)]
    order = np.random.default_rng(0).permutation(len(blocks))[: 100 * DICTIONARY_BYTES // BLOCK_BYTES * 4]
    blocks = [blocks[i] for i in order]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


class Compressors:
    """Both dictionaries ready for use."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.pair = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)]

    def difference(self, text: str | None) -> float:
        """From -1 to 1, higher for texts that the good dictionary suits better; 0 for an empty text."""
        blocks = _blocks(text or "")
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.pair)
        return (bad - good) / max(good, bad, 1)


def fit(texts: list[str], labels: np.ndarray, good_share: float) -> QualityModel:
    """Build the dictionaries from every other text of each class and calibrate on the rest.

    ``good_share`` is the share of good texts that the probabilities must reflect.
    """
    place = np.zeros(len(labels), np.int64)
    for value in (0, 1):
        place[labels == value] = np.arange((labels == value).sum())
    built = place % 2 == 0
    good, bad = (_dictionary([t for t, b, y in zip(texts, built, labels) if b and y == value]) for value in (1, 0))
    tools, rest = Compressors(good, bad), np.flatnonzero(~built)
    x, y = np.array([tools.difference(texts[i]) for i in rest]), labels[rest]
    prior = float(np.log(good_share / (1 - good_share)))
    if len(set(y.tolist())) < 2:
        return QualityModel(good, bad, 10.0, prior)
    weight = np.where(y == 1, good_share / (y == 1).sum(), (1 - good_share) / (y == 0).sum())
    design, at = np.stack([x, np.ones(len(x))], axis=1), np.array([10.0, prior])
    for _ in range(50):  # Newton's method with a slight pull to 0
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 1e-5 * at
        bend = (design.T * (weight * p * (1 - p))) @ design + 1e-5 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -5, 5)
    return QualityModel(good, bad, float(at[0]), float(at[1]))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, max_per_class: int = MAX_PER_CLASS) -> QualityModel:
    """Fit on ``labels.quality`` of a bounded sample of the documents that ``learn_from`` admits."""
    n = labels.filter(learn_from & F.col("quality").isin(0, 1)).agg(F.sum(F.col("quality").cast("int")), F.count("quality")).first()
    good_share = ((n[0] or 0) + 1) / (n[1] + 2)
    sample = labelled_sample(docs, labels, "quality", learn_from, max_per_class)

    def fit_sample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        model = fit(group["text"].tolist(), group["label"].to_numpy(np.int64), good_share)
        return pd.DataFrame([vars(model)])

    rows = sample.groupBy(F.lit("all")).applyInPandas(fit_sample, "good binary, bad binary, slope double, intercept double").collect()
    if not rows:
        return QualityModel(b"", b"", 0.0, float(np.log(good_share / (1 - good_share))))
    return QualityModel(bytes(rows[0].good), bytes(rows[0].bad), rows[0].slope, rows[0].intercept)


def score_column(model: QualityModel, text: Column) -> Column:
    """Probability that a whole text is good, as a column; a missing text counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tools = Compressors(model.good, model.bad)
        for texts in batches:
            z = model.intercept + model.slope * np.array([tools.difference(t) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return scored(text)
