"""From raw documents to packed training batches, one written table after the other.

Each stage works on all that the one before it kept and decides with one operator. Stages are
written below the shared folder, so a lost executor never costs more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridalign.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from gridalign.llm.jobs import TOXIC_FROM
from gridalign.session import work_dir
from gridalign.sources.sinks import write_table
from gridalign.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from all labelled ones doesn't hold to be toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.filter(toxicity.score_column(model, F.col("text")) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    kept = exact_duplicates.exact_duplicates(docs).filter("kept").select("doc_id")
    return _only(docs, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    found = near_duplicates.near_duplicate_components(docs)
    return _only(docs, found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them, in the order of the mix."""
    return mixing.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of the documents' words with their length bucket and batch."""
    return packing.packed(docs)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``ids``. Documents without an id can't be told apart by it, so all of them stay."""
    known = docs.filter(F.col("doc_id").isNotNull()).join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return known.select(*docs.columns).dropDuplicates(["doc_id"]).unionByName(docs.filter(F.col("doc_id").isNull()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` in order and return what the last one wrote."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
