"""Jobs over a folder of tables, one function ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table
from . import (
    exact_duplicates,
    fill_middle,
    html_text,
    language_id,
    mixing,
    near_duplicates,
    ngram_model,
    packing,
    quality,
    token_alignment,
    toxicity,
    url_rules,
    vector_search,
)

#: Hosts and paths with the verdict on their pages.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extracted(read_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents with source weights 1, 2, 3 in turn takes of each, in words."""
    found = mixing.mixed(read_table(spark, tables_dir, "documents"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, n: total + n).alias("taken")
    return found.select("doc_id", "size", "source_size", "target", taken, "source", "first_finish")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stands for all with its text."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(3) == 1
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_column(model, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by three-word shingle sets with a Jaccard similarity of 0.9 or more."""
    like = near_duplicates.Similarity(least=90, most=100, words=3)
    return near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"), like)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(5) == 0
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), quality.score_column(model, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences in length buckets and token-budget batches."""
    return packing.packed(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged(read_table(spark, tables_dir, "pages"), rules)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(7) == 2
    model = ngram_model.train(docs.filter(~held_out | held_out.isNull()))
    found = ngram_model.score_texts(docs, model)
    total = F.lit(model.words.total).cast("long")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", total.alias("train_tokens"), "base_score", "score")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(4) == 2
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.labelled(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged to fill in its middle, as hashes of the output and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", fill_middle.fill_middle(F.col("text"), fill_middle.draws_of(F.col("doc_id"))).alias("found"))
    found = found.select("doc_id", "found.*").withColumn("restored", fill_middle.restored(F.col("output"), F.col("form")))
    hashes = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)


def token_links(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how usual its links are in the corpus.

    Tokenizer files are read from ``tokenizers_dir``, by default the folder that TOKENIZER_DIR names.
    """
    files = token_alignment.Tokenizers.read(tokenizers_dir or os.environ["TOKENIZER_DIR"])
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "token-links")
    found = docs.select("doc_id", token_alignment.aligned(F.col("text"), files).alias("found")).select("doc_id", "found.*")
    groups_hash = F.when(F.col("n_links") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = found.withColumns({"row": F.monotonically_increasing_id(), "groups_sha256": groups_hash}).drop("groups")
    found = write_table(found, f"{folder}/alignments")
    counts = write_table(token_alignment.pair_counts(found), f"{folder}/counts")
    found = token_alignment.link_strength(spark, found, counts)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
