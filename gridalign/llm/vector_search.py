"""Nearest neighbours by a permutation index.

Some vectors are pivots. A vector is described by its nearest pivots in order, and posted in those
pivots' inverted files with its place in the order. Vectors whose orders are alike are near: the
inverted files of a query's pivots add up the footrule distance between orders, and the best few
per cent are ranked again by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIVOTS = 256  # the index is fitted on this many vectors
NEAREST_PIVOTS = 96
RERANKED = 0.04  # share of a block's vectors that are compared exactly, RERANKED_LEAST at least
RERANKED_LEAST = 256
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 2_048


def usable(vector: Column) -> Column:
    """Whether a vector has a length, and neither null nor non-finite components."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(wide, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def pivot_order(units: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Each vector's ``length`` nearest pivots, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :length]


class InvertedFiles:
    """A block's vectors posted under their nearest pivots."""

    def __init__(self, orders: np.ndarray, pivots: int) -> None:
        self.size, self.length = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.rows = by_pivot // self.length
        self.places = (by_pivot % self.length).astype(np.int32)
        self.ends = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))

    def likeness(self, order: np.ndarray) -> np.ndarray:
        """Higher for a smaller footrule distance to ``order``, where a missing pivot has the place after the last.

        Of the distance, only shared pivots make a difference: each takes off twice what the larger
        of its two places leaves to the end.
        """
        total = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(order):
            part = slice(self.ends[pivot], self.ends[pivot + 1])
            total[self.rows[part]] += self.length - np.maximum(self.places[part], place)
        return total


def most_alike(likeness: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest values in ascending order; of equal ones the first are taken."""
    least = np.partition(likeness, -n)[-n]
    above = likeness > least
    above[np.flatnonzero(likeness == least)[: n - np.count_nonzero(above)]] = True
    return np.flatnonzero(above)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest found to each query among all other rows of ``vectors(vec_id, embedding)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision;
    ties go to the smaller ``vec_id``. Vectors that aren't ``usable`` or have another length than
    most of the pivots, and rows without an id, take no part. Each block of queries meets each block of rows once, and
    leaves ``k`` rows for each query. In a block of ``RERANKED_LEAST`` rows or fewer all are compared.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    sizes = [len(r["embedding"]) for r in sample] or [0]
    width = max(sorted(set(sizes)), key=sizes.count)
    pivots = _units(pd.Series([np.array(r["embedding"]) for r in sample if len(r["embedding"]) == width] or [np.ones(1)]))
    rows = rows.filter(F.size("embedding") == width)
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    row_blocks, query_blocks = 1 + n_rows // BLOCK_ROWS, 1 + n_queries // BLOCK_QUERIES

    def spread(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        part = part.withColumn(own, F.pmod(F.xxhash64(F.lit(5), "vec_id"), F.lit(blocks)).cast("int"))
        return part.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = spread(rows.filter(is_query), "query_block", query_blocks, "row_block", row_blocks)
    right = spread(rows, "row_block", row_blocks, "query_block", query_blocks)

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(block):
            block = block.sort_values("vec_id", kind="stable")
            units, ids = _units(block["embedding"]), block["vec_id"].to_numpy()
            length = min(NEAREST_PIVOTS, len(pivots))
            files = InvertedFiles(pivot_order(units, pivots, length), len(pivots))
            asked = _units(queries["embedding"])
            depth = min(len(ids), max(RERANKED_LEAST, int(RERANKED * len(ids))) + 1)
            for query, unit, order in zip(queries["vec_id"], asked, pivot_order(asked, pivots, length)):
                near = most_alike(files.likeness(order), depth)
                near = near[ids[near] != query]
                score = np.einsum("ij,j->i", units[near], unit)
                best = np.argsort(-score, kind="stable")[:k]
                found["query_id"].append(np.full(len(best), query))
                found["vec_id"].append(ids[near[best]])
                found["score"].append(score[best])
        return pd.DataFrame({name: np.concatenate(x) if x else [] for name, x in found.items()})

    kind = dict(vectors.dtypes)["vec_id"]
    by = ("query_block", "row_block")
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(search, f"query_id {kind}, vec_id {kind}, score double")
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    ranked = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
