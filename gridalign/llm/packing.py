"""Pack sequences into batches with little padding.

The lengths of all sequences make a histogram. Dynamic programming over it finds the bucket
boundaries that waste the fewest padding tokens, and each bucket's sequences fill batches of a fixed
token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import work_dir
from ..sources.sinks import write_table
from .mixing import word_count

MAX_LENGTH = 2048  # longer documents are split into sequences of this length
BUCKETS = 16
BATCH_TOKENS = 65536
SLICE_BITS = 10  # a bucket's sequences are numbered in 2 ** 10 parts side by side


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` ranges of lengths, so that padding to them costs the fewest tokens."""
    if not len(lengths):
        return []
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    rows, n = np.append(0, np.cumsum(counts)), len(lengths)
    # Padded tokens of the first j lengths; real tokens are the same for every choice.
    cost = rows[1:] * lengths
    cost = np.append(0, cost)
    choices = []
    for _ in range(min(buckets, n) - 1):
        grown, choice = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            total = cost[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            choice[j] = np.argmin(total)
            grown[j] = total[choice[j]]
        cost = grown
        choices.append(choice)
    bounds, j = [int(lengths[-1])], n
    for choice in reversed(choices):
        j = int(choice[j])
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
    return bounds[::-1]


def sequences(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """``(doc_id, first_word, length)``: each document's words in sequences of ``max_length`` at most.

    Words are runs of characters other than ASCII white space. Documents without words have no sequence.
    """
    sized = docs.select("doc_id", word_count(F.col("text")).alias("_size"))
    # Written once: every later step needs the lengths, and counting words is the costly part.
    sized = write_table(sized, f"{work_dir(docs.sparkSession, 'packing')}/lengths").filter("_size > 0")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_size") - 1, F.lit(max_length).cast("long")))
    cut = sized.select("doc_id", "_size", start.alias("first_word"))
    return cut.select("doc_id", "first_word", F.least(F.col("_size") - F.col("first_word"), F.lit(max_length)).alias("length"))


def packed(
    docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Every sequence of ``docs(doc_id, text)`` with its bucket and batch.

    Returns ``doc_id``, ``first_word``, ``length``, ``padded_length`` (its bucket), ``batch`` (numbered
    from 0 in each bucket) and ``place`` in the batch. A batch holds as many sequences as fit
    ``batch_tokens`` when padded, at least one; only a bucket's last batch may be smaller. Repeated
    rows are packed as often as they occur. Reruns agree up to the order of equal rows.
    """
    cut = sequences(docs, max_length)
    # At most max_length rows, whatever the size of the table.
    histogram = cut.groupBy("length").count().collect()
    bounds = bucket_bounds(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    padded = F.array_min(F.filter(F.array(*(F.lit(b) for b in bounds or [max_length])), lambda b: b >= F.col("length")))
    ticket = F.xxhash64(F.lit(23), "doc_id", "first_word")
    placed = cut.withColumn("padded_length", padded).withColumn("_ticket", ticket)
    placed = placed.withColumn("_slice", F.shiftright("_ticket", 64 - SLICE_BITS).cast("int"))
    # Number a bucket's sequences by slices of the shuffled order, so that no bucket is in one task.
    slices = placed.groupBy("padded_length", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy("padded_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("padded_length", "_slice", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy("padded_length", "_slice").orderBy("_ticket", "doc_id", "first_word")
    placed = placed.withColumn("_number", F.row_number().over(within) - 1).join(slices, ["padded_length", "_slice"])
    number = F.col("_ahead") + F.col("_number")
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    return placed.select(
        "doc_id",
        "first_word",
        "length",
        "padded_length",
        F.floor(number / fits).alias("batch"),
        (number % fits).cast("int").alias("place"),
    )
