"""Mix sources to target weights by weighted fair queueing.

Every source's documents queue in a shuffled order. A document's virtual finish time is the number
of its source's words up to and including it, divided by the source's target; a source that must
repeat queues again, one round after the other. Sorted by finish time, the documents interleave in
proportion to the targets at every point, and the mix ends where the budget is spent.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ..session import work_dir
from ..sources.sinks import write_table

MAX_ROUNDS = 3  # a document is taken this often at most
SLICE_BITS = 10  # a source's queue is summed in 2 ** 10 parts side by side


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``sizes(source, source_size, weight)`` with each source's ``target``, in words.

    The targets share out all words by weight. None is above ``max_rounds`` times its source; what
    such a source leaves over goes to the others by weight. The table has one row for each source.
    """
    cap = F.col("source_size") * max_rounds
    # Sources fill up in the order of cap / weight; the first that doesn't sets the level for the rest.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (
        sizes.withColumn("_full", F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_open", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_full")) / F.col("_open"))
        .withColumn("_level", F.min(F.when(cap >= F.col("_level") * F.col("weight"), F.struct(cap / F.col("weight"), "_level"))).over(everything)["_level"])
    )
    target = F.least(cap.cast("double"), F.col("_level") * F.col("weight"))
    return level.select("source", "source_size", "weight", F.coalesce(target, F.lit(0.0)).alias("target"))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources(source, source_size)`` with the given weights in turn, by code point, a missing source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def fair_queue(docs: DataFrame, targets: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``docs(doc_id, source, size)`` with what the mix takes of each document, and when.

    Adds ``source_size``, ``target``, ``takes`` (words taken in each round that takes any) and
    ``first_finish``, the finish time of the first round. The budget ends inside a document of most
    sources; of that one the first words are taken. The shuffle depends on ``doc_id`` alone, so
    reruns agree. Nothing is taken of documents without words.

    A source's queue is cut into slices of the shuffled order that are summed side by side, so that
    one source may hold most documents.
    """
    ticket = F.xxhash64(F.lit(17), "doc_id")
    queued = docs.withColumn("_ticket", ticket).withColumn("_slice", F.shiftright("_ticket", 64 - SLICE_BITS).cast("int"))
    queued = queued.withColumn("_missing", F.col("source").isNull()).withColumn("_source", F.coalesce("source", F.lit("")))
    slices = queued.groupBy("_missing", "_source", "_slice").agg(F.sum("size").alias("_sum"))
    ahead = Window.partitionBy("_missing", "_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_ahead", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum")
    known = targets.withColumn("_missing", F.col("source").isNull()).withColumn("_source", F.coalesce("source", F.lit("")))
    slices = slices.join(known.drop("source", "weight"), ["_missing", "_source"])
    within = Window.partitionBy("_missing", "_source", "_slice").orderBy("_ticket", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = queued.withColumn("_until", F.sum("size").over(within)).join(slices, ["_missing", "_source", "_slice"])
    until = F.col("_ahead") + F.col("_until")
    budget = F.round("target").cast("long") - until + F.col("size")
    takes = [F.greatest(F.least(budget - F.col("source_size") * r, F.col("size")), F.lit(0)) for r in range(max_rounds)]
    return queued.select(
        *docs.columns,
        "source_size",
        "target",
        F.filter(F.array(*takes), lambda n: n > 0).alias("takes"),
        F.when(F.col("target") > 0, until / F.col("target")).alias("first_finish"),
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """For every row of ``docs(doc_id, text, source)`` what a mix with cyclic source weights takes of it."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Written once: sources, slices and queues all need the sizes, and counting words is the costly part.
    sized = write_table(sized, f"{work_dir(docs.sparkSession, 'mixing')}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return fair_queue(sized, source_targets(cyclic_weights(sources, weights), max_rounds), max_rounds)


@F.pandas_udf(StringType())
def _first_words(text: pd.Series, n_words: pd.Series) -> pd.Series:
    """The text up to the end of its n-th word; null where the text is."""

    def cut(value: str | None, n: int) -> str | None:
        if value is None:
            return None
        last = next(islice(re.finditer(r"[^\x20\x09-\x0D]+", value), int(n) - 1, None), None)
        return value[: last.end()] if last else value

    return pd.Series([cut(t, n) for t, n in zip(text, n_words)], dtype=object)


def mixed_texts(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, globally sorted by finish time.

    Where only the first words of a document are taken, its text ends there. Rows that repeat a
    ``doc_id`` are taken alike.
    """
    taken = mixed(docs, weights, max_rounds).dropDuplicates(["doc_id"])
    rounds = F.posexplode("takes").alias("_round", "_words")
    taken = taken.select(F.col("doc_id").alias("_id"), "size", "source_size", "target", "first_finish", rounds)
    finish = F.col("first_finish") + F.col("_round") * F.col("source_size") / F.col("target")
    cut = F.when(F.col("_words") < F.col("size"), F.col("_words"))
    taken = taken.select("_id", cut.alias("_cut"), finish.alias("_finish"))
    queued = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
    shortened = _first_words(F.when(F.col("_cut").isNotNull(), F.col("text")), F.coalesce("_cut", F.lit(0)))
    queued = queued.withColumn("text", F.coalesce(shortened, F.col("text")))
    return queued.repartitionByRange("_finish", "doc_id").sortWithinPartitions("_finish", "doc_id").select(*docs.columns)
