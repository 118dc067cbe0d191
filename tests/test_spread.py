"""Cells are made by many tasks, however small the grids and spans are that they come from."""

from pyspark.sql import functions as F

from gridalign.operators import geometry as G
from gridalign.operators import grid as GR
from gridalign.plans.alignment import write_by_region


def tasks(cells):
    return cells.groupBy(F.spark_partition_id().alias("task")).count().count()


def test_grid_cells_are_spread(spark):
    grid = spark.createDataFrame([("r", 100.0, 0.0, -100.0, 0.0, 50, 60)], "region_id string, a double, c double, e double, f double, width int, height int")
    cells = GR.grid_cells(grid)
    assert cells.count() == 3000 and tasks(cells) > 4


def test_cells_of_spans_are_spread(spark):
    spans = spark.range(60).selectExpr("'r' AS region_id", "CAST(id AS int) AS row", "array(named_struct('first', 3, 'last', 52)) AS spans").coalesce(1)
    cells = G.cells_of_spans(spans)
    assert cells.count() == 3000 and tasks(cells) > 4


def test_spans_already_placed_by_row_are_spread(spark):
    """Spans come out of a grouping by region and row, whose few small partitions Spark merges."""
    parts = spark.range(60).selectExpr("'r' AS region_id", "CAST(id AS int) AS row", "array(named_struct('first', 3, 'last', 52)) AS spans")
    cells = G.cells_of_spans(G.spans_in_regions(parts.repartition("region_id", "row")))
    assert cells.count() == 3000 and tasks(cells) > 4


def test_cells_in_spans_are_kept_once(spark):
    spans = spark.sql("SELECT 'r' AS region_id, 1 AS row, array(named_struct('first', 2, 'last', 3), named_struct('first', 6, 'last', 6)) AS spans")
    cells = spark.range(20).selectExpr("CAST(id % 10 AS int) AS col", "'r' AS region_id", "CAST(id DIV 10 AS int) AS row", "id AS value")
    found = G.cells_in_spans(cells, spans)
    assert found.columns == cells.columns
    assert sorted((r.row, r.col) for r in found.collect()) == [(1, 2), (1, 3), (1, 6)]


def test_a_region_is_written_by_few_tasks(spark, tmp_path):
    cells = spark.range(0, 400, numPartitions=20).selectExpr("concat('r', id % 5) AS region_id", "CAST(id AS int) AS row", "1.0 AS value")
    assert write_by_region(cells, str(tmp_path / "cells")).count() == 400
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 5
