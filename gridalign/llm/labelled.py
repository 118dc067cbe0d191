"""A bounded, repeatable sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, max_per_class: int
) -> DataFrame:
    """Texts of at most ``max_per_class`` documents labelled 1 and as many labelled 0.

    ``learn_from`` is a condition on ``doc_id``. The documents with the smallest hash of their id
    are taken, so the sample is spread over the table and every run takes the same one. Its ids are
    few by construction and are broadcast: no text is shuffled to find it. Labels other than 0 and
    1, and rows without an id, are left out; a missing text counts as empty.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(
        learn_from & F.col("doc_id").isNotNull()
    )
    picked = None
    for value in (0, 1):
        part = usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked.dropDuplicates(["doc_id"])), "doc_id")
