"""Classifiers on held-out labels, and the language model against direct sums."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridalign.llm import jobs, ngram_model, quality, toxicity

TEXTS = [None, "", "a b a b a c", "A b\ta", "b a b a b", "c c c a", "a b"]  # made up


def held_out_auc(spark, found, tables, label):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = found.filter("held_out").join(labels, "doc_id").toPandas()
    ranks, good = rows["score"].rank(), rows["label"] == 1
    return (ranks[good].mean() - (good.sum() + 1) / 2) / (~good).sum()


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    assert held_out_auc(spark, jobs.toxicity_scores(spark, tables), tables, "toxic") > 0.95
    assert held_out_auc(spark, jobs.quality_scores(spark, tables), tables, "quality") > 0.93


@pytest.mark.parametrize("model, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_without_labels(spark, model, label):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    for rows in ([], [(2, 1)], [(2, 1), (3, None), (None, 0), (4, 7)]):
        labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
        fitted = model.train(docs, labels, F.lit(True))
        scores = [r[0] for r in docs.select(model.score_column(fitted, F.col("text"))).collect()]
        assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)


def test_bigram_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = ngram_model.train(docs)
    known = [next(ngram_model.word_hashes([w]))[0][0] for w in "abc"]
    for context in (*known, ngram_model.END):
        total = 0.0
        for word in (*known, ngram_model.END, np.uint64(12345)):
            total += 10 ** model.score(np.array([context, word], np.uint64))[2][1]
        assert total == pytest.approx(1)


def test_counts_and_base_scores(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, "new a"])), "doc_id long, text string")
    model = ngram_model.train(docs.filter("doc_id < 7"))
    tokens = [[*(t or "").lower().split(), None] for t in [*TEXTS, "new a"]]
    counts = Counter(w for t in tokens[:7] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for row in ngram_model.score_texts(docs, model).collect():
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert row.score < 0


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = ngram_model.score_texts(docs, ngram_model.train(docs.filter("doc_id > 1"))).first()
    assert found.n_tokens == 3 and found.n_known == 0 and found.score <= 0


def test_long_texts_are_read_whole():
    model = toxicity.fit(["vile words", "vile again", "vile vile", "fine words", "fine again", "so fine"], np.array([1, 1, 1, 0, 0, 0]))
    long = "calm text " * 300_000
    assert toxicity.score(model, long + " vile") > toxicity.score(model, long)
    assert pd.notna(toxicity.score(model, None))
