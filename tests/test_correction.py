"""Bias correction and changes of the station network, on made-up station-months with known answers."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridalign.operators import bias
from gridalign.plans import correction, exposure

MONTHS = [date(2024, m, 1) for m in range(1, 7)]
PAIR = "region_id string, month date, latitude double, longitude double, satellite_pm25 double, ground_pm25 double"


def station_pairs(spark, shift, noise=1.0):
    """Ground values on the line 5 + 1.5 x, shifted by region."""
    rng = np.random.default_rng(4)
    rows = []
    for region, extra in shift.items():
        for station in range(20):
            for month in MONTHS:
                x = float(rng.uniform(20, 90))
                rows.append((region, month, float(station), float(len(region)), x, 5 + 1.5 * x + extra + float(rng.normal(0, noise))))
    return spark.createDataFrame(rows, PAIR)


def test_folds_keep_places_together_and_balanced(spark):
    rows = spark.range(2_003).select((F.col("id") % 401).cast("double").alias("latitude"), F.lit(-0.0).alias("longitude"), "id")
    found = bias.site_folds(rows).collect()
    assert len(found) == 2_003
    folds = defaultdict(set)
    for r in found:
        folds[r.latitude].add(r.fold)
    assert all(len(f) == 1 for f in folds.values())
    sizes = np.bincount([next(iter(f)) for f in folds.values()], minlength=5)
    assert sizes.sum() == 401 and sizes.max() - sizes.min() <= 1
    again = {r.id: r.fold for r in bias.site_folds(rows.repartition(7)).collect()}
    assert again == {r.id: r.fold for r in found}


def test_correction_finds_the_line_and_each_regions_shift(spark):
    training = station_pairs(spark, {"a": 12.0, "bb": -12.0}, noise=0.0)
    cells = spark.createDataFrame(
        [(r, "g", m, 0, 0, v) for r in ("a", "bb", "none") for m, v in ((MONTHS[0], 40.0), (date(2030, 1, 1), 40.0), (MONTHS[1], None))],
        "region_id string, grid_id string, month date, row int, col int, value double",
    )
    found = {(r.region_id, r.month): r.corrected_pm25 for r in correction.correct_cells(cells, training).collect()}
    assert len(found) == 9 and all(found[r, MONTHS[1]] is None for r in ("a", "bb", "none"))
    # Regions are 24 apart; shrinking takes about a tenth off their shifts.
    for region, expected in (("a", 77.0), ("bb", 53.0), ("none", 65.0)):
        assert found[region, MONTHS[0]] == pytest.approx(expected, abs=2.5)
        assert found[region, date(2030, 1, 1)] == pytest.approx(expected, abs=2.5)


def test_held_out_places_are_predicted_better(spark):
    rows = bias.site_folds(station_pairs(spark, {"a": 12.0, "bb": -12.0}, noise=3.0))
    errors = bias.held_out_errors(rows).collect()
    assert sorted(r.fold for r in errors) == [0, 1, 2, 3, 4] and sum(r.n_rows for r in errors) == rows.count()
    assert all(r.rmse_corrected < 5 < 25 < r.rmse_satellite for r in errors)


def test_nothing_to_learn_from_changes_nothing(spark):
    cells = spark.createDataFrame([("a", "g", MONTHS[0], 0, 0, 40.0)], "region_id string, grid_id string, month date, row int, col int, value double")
    assert correction.correct_cells(cells, spark.createDataFrame([], PAIR)).first().corrected_pm25 == 40.0


def test_cells_are_not_shuffled_to_be_corrected(spark, tmp_path):
    columns = "'a' AS region_id, 'g' AS grid_id, DATE'2024-01-01' AS month, 0 AS row, CAST(id AS int) AS col, 40.0D AS value"
    spark.range(1_000).selectExpr(*columns.split(", ")).write.parquet(str(tmp_path / "cells"))
    found = correction.correct_cells(spark.read.parquet(str(tmp_path / "cells")), station_pairs(spark, {"a": 0.0}))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_changes_split_into_air_and_network(spark):
    values = {("s", 1): (10.0, 14.0, 15.0), ("s", 2): (20.0, 22.0, None), ("s", 3): (None, 60.0, None), ("s", 4): (None, None, None)}
    rows = [("r", *station, MONTHS[i], v) for station, series in values.items() for i, v in enumerate(series)]
    rows = spark.createDataFrame(rows, "region_id string, registry_file string, sheet_row int, month date, ground_pm25 double")
    gaps = [("r", MONTHS[0], 15.0, 30.0), ("r", MONTHS[1], 32.0, 31.0), ("r", MONTHS[2], 15.0, None), ("r", MONTHS[4], None, 9.0), ("r", MONTHS[5], None, 8.0)]
    gaps = spark.createDataFrame(gaps, "region_id string, month date, station_pm25 double, exposure_pm25 double")
    found = {r.month: tuple(r)[2:] for r in exposure.split_changes(rows, gaps).collect()}
    assert found == {
        MONTHS[1]: (17.0, 3.0, 14.0, 1.0, 2, 1, 0),
        MONTHS[2]: (-17.0, 1.0, -18.0, None, 1, 0, 2),
        MONTHS[5]: (None, None, None, -1.0, 0, 0, 0),
    }
