"""Warps of made-up rasters: linear and constant fields, totals, missing cells, and shared area by brute force."""

import itertools

import pytest
from pyspark.sql import functions as F

from gridalign.operators import grid as GR
from gridalign.operators import overlap
from gridalign.operators import resample as RS
from gridalign.sources.sinks import write_table

CELLS = "grid_id string, month date, row int, col int, value double"
GRID = "region_id string, grid_id string, a double, c double, e double, f double, width int, height int"


def field(spark, size, value, missing=()):
    rows = [("g", None, r, c, value(r, c)) for r in range(size) for c in range(size) if (r, c) not in missing]
    return spark.createDataFrame(rows, CELLS)


def bilinear(targets, source, cells):
    return RS.bilinear(lambda regions: targets.join(regions, "region_id", "left_semi"), source, cells)


def warped(spark, cells, size, step, places, reach_step):
    """Values at ``places`` (x, y) of a source of unit cells, for target cells of ``reach_step``."""
    source = spark.createDataFrame([("r", "g", 1.0, 0.0, -1.0, 0.0, size, size)], GRID)
    steps = spark.createDataFrame([("r", reach_step, reach_step)], "region_id string, lon_step double, lat_step double")
    targets = spark.createDataFrame([("r", i, 0, x, -y) for i, (x, y) in enumerate(places)], "region_id string, row int, col int, lon double, lat double")
    return {r.row: r.value for r in bilinear(targets, RS.with_reach(source, steps), cells).collect()}


@pytest.mark.parametrize("step", [0.1, 1.0, 1.3, 2.0, 3.7])
def test_linear_field_stays_linear(spark, step):
    places = [(8 + step * i, 9.3 + 0.7 * step * i) for i in range(-1, 2)]
    found = warped(spark, field(spark, 20, lambda r, c: 2.0 * c + 3.0 * r), 20, 1.0, places, step)
    for i, (x, y) in enumerate(places):
        assert found[i] == pytest.approx(2 * (x - 0.5) + 3 * (y - 0.5))


@pytest.mark.parametrize("step", [1.0, 1.3, 2.5])
def test_every_source_cell_counts(spark, step):
    """A single cell with people is seen by some target cell, wherever it lies."""
    places = [(step * (i + 0.5), step * (j + 0.5)) for i in range(int(12 / step)) for j in range(int(12 / step))]
    for r, c in ((4, 4), (5, 6), (7, 3)):
        found = warped(spark, field(spark, 12, lambda i, j, r=r, c=c: float((i, j) == (r, c))), 12, 1.0, places, step)
        assert sum(found.values()) > 0


def test_missing_cells_do_not_spread(spark):
    cells = field(spark, 4, lambda r, c: 5.0, missing={(1, 1)})
    found = warped(spark, cells, 4, 1.0, [(1.4, 1.4), (2.1, 1.5), (0.9, 1.5), (0.1, 0.1), (-0.2, 1.0)], 0.1)
    assert found == pytest.approx({1: 5.0, 2: 5.0, 3: 5.0})


def test_months_are_warped_apart(spark):
    cells = spark.sql(
        "SELECT 'g' AS grid_id, m AS month, r AS row, c AS col, CAST(month(m) * 10 + c AS double) AS value "
        "FROM (SELECT explode(array(DATE'2024-01-01', DATE'2024-02-01')) AS m), (SELECT explode(array(0, 1)) AS r), (SELECT explode(array(0, 1)) AS c)"
    )
    source = spark.createDataFrame([("r", "g", 1.0, 0.0, -1.0, 0.0, 2, 2)], GRID)
    target = spark.createDataFrame([("r", 0, 0, 1.0, -1.0)], "region_id string, row int, col int, lon double, lat double")
    found = {r.month.month: r.value for r in bilinear(target, source.withColumns({"reach_u": F.lit(1), "reach_v": F.lit(1)}), cells).collect()}
    assert found == {1: 10.5, 2: 20.5}


def brute_shares(cells, width, height):
    found = {}
    for name, u0, u1, v0, v1 in cells:
        (u0, u1), (v0, v1) = sorted((u0, u1)), sorted((v0, v1))
        for row, col in itertools.product(range(height), range(width)):
            shared = max(0, min(u1, col + 1) - max(u0, col)) * max(0, min(v1, row + 1) - max(v0, row))
            if shared > 0:
                found[name, row, col] = (shared, shared / ((u1 - u0) * (v1 - v0)))
    return found


def test_overlaps_match_brute_force(spark):
    cells = [("in", 0.2, 0.7, 1.1, 1.9), ("wide", -1.5, 3.25, 0.5, 2.5), ("flipped", 2.0, 1.0, 3.5, 2.25), ("out", 4.0, 5.0, 0.0, 1.0), ("edge", 3.0, 4.0, -1.0, 0.0)]
    df = spark.createDataFrame([(*c, 4, 3) for c in cells], "name string, u0 double, u1 double, v0 double, v1 double, width int, height int")
    found = {(r["name"], r.t_row, r.t_col): (r.area, r.share) for r in overlap.overlaps(df).collect()}
    want = brute_shares(cells, 4, 3)
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("cell", [0.0003, 0.004])
def test_area_kernels_keep_totals_and_constants(spark, tmp_path, cell):
    """Cells of about 30 and 400 m on a metric grid of 100 m cells that covers them all."""
    n = 12
    source = spark.createDataFrame([("r", "g", cell, 77.2, -cell, 28.6, n, n)], GRID)
    bounds = spark.createDataFrame([("r", 77.2, 28.6 - n * cell, 77.2 + n * cell, 28.6)], "region_id string, lon_min double, lat_min double, lon_max double, lat_max double")
    target = GR.common_grids(bounds.join(GR.utm_zones(bounds), "region_id"))

    def rectangles(name, cells):
        return write_table(RS.projected_cells(cells, source, target), str(tmp_path / name))

    values = field(spark, n, lambda r, c: 1.0 + r * c % 5)
    totals = RS.area_kernels(rectangles("varied", values), ["sum", "min"])
    assert totals.agg(F.sum("sum")).first()[0] == pytest.approx(values.agg(F.sum("value")).first()[0])
    flat = RS.area_kernels(rectangles("flat", field(spark, n, lambda r, c: 7.0)))
    for r in flat.drop("sum").collect():
        assert [r[k] for k in RS.AREA_KERNELS if k != "sum"] == pytest.approx([7.0] * 8)
