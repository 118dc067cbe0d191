"""Shared area of the cells of two grids, from the overlaps of their rows and columns.

A source cell is a rectangle in the index space of the target grid: it reaches from ``u0`` to ``u1`` in
target columns and from ``v0`` to ``v1`` in target rows. It meets exactly the columns and rows that these
intervals touch, and what it shares with a target cell is the product of both overlaps. Cells are never
compared with each other: the touched rows and columns follow from the interval ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlaps(cells: DataFrame, width: str = "width", height: str = "height") -> DataFrame:
    """``cells`` repeated for each target cell (``t_row``, ``t_col``) that they share area with.

    ``share`` is the part of the source cell that lies in the target cell, ``area`` the shared area in
    target cells. What lies outside the ``width`` x ``height`` target grid is left out.
    """
    ends = {
        "_u0": F.least("u0", "u1"),
        "_u1": F.greatest("u0", "u1"),
        "_v0": F.least("v0", "v1"),
        "_v1": F.greatest("v0", "v1"),
    }
    found = cells.withColumns(ends).drop("u0", "u1", "v0", "v1")
    for index, low, high, size in (("t_row", "_v0", "_v1", height), ("t_col", "_u0", "_u1", width)):
        first = F.greatest(F.floor(low), F.lit(0)).cast("int")
        last = F.least(F.ceil(high) - 1, F.col(size) - 1).cast("int")
        found = found.filter((F.col(high) > 0) & (F.col(low) < F.col(size)) & (last >= first))
        found = found.withColumn(index, F.explode(F.sequence(first, last)))
    shared = [
        F.least(F.col(high), F.col(index) + 1) - F.greatest(F.col(low), F.col(index).cast("double"))
        for index, low, high in (("t_row", "_v0", "_v1"), ("t_col", "_u0", "_u1"))
    ]
    found = found.withColumn("area", shared[0] * shared[1])
    whole = (F.col("_u1") - F.col("_u0")) * (F.col("_v1") - F.col("_v0"))
    return found.withColumn("share", F.col("area") / whole).filter(F.col("area") > 0).drop(*ends)


def between_degree_grids(cells: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``u0`` to ``v1`` of cells (row, col), for grids whose affines are the columns with these prefixes."""

    def edge(index: Column, step: str, start: str) -> Column:
        return (F.col(f"{source}{start}") + F.col(f"{source}{step}") * index - F.col(f"{target}{start}")) / F.col(f"{target}{step}")

    return cells.withColumns(
        {
            "u0": edge(F.col("col"), "a", "c"),
            "u1": edge(F.col("col") + 1, "a", "c"),
            "v0": edge(F.col("row"), "e", "f"),
            "v1": edge(F.col("row") + 1, "e", "f"),
        }
    )
