"""Population-weighted PM2.5: sums of made-up cells, and wards against their city on the test tables."""

import os

import pytest

from gridalign.plans import exposure
from gridalign.sources.tables import CITIES_AND_TOWNS, Deliveries


def test_exposure_weighs_by_people(spark):
    cells = spark.createDataFrame([("a", 10.0, 100.0), ("a", 30.0, 50.0), ("b", 0.0, 80.0)], "place string, people double, pm25 double")
    places = spark.createDataFrame([("a",), ("b",), ("c",)], "place string")
    found = {r.place: (r.population, r.exposure_pm25) for r in exposure.exposure(cells, places, ("place",)).collect()}
    assert found == {"a": (40.0, 62.5), "b": (0.0, None), "c": (0.0, None)}


def test_exposure_reads_the_aligned_grids(spark, data_root, tmp_path):
    """Population is warped once, for the stations and the people alike."""
    tables = Deliveries(os.path.join(data_root, "sf0.001"), CITIES_AND_TOWNS)
    assert exposure.exposure_gap(spark, tables, str(tmp_path)).filter("population > 0").count() > 0
    assert len(list(tmp_path.rglob("warped_population"))) == 1


def test_single_wards_are_their_city(spark, data_root):
    """Where a region has one polygon, its ward breathes what the city does."""
    tables = os.path.join(data_root, "sf0.001")
    wards = exposure.ward_exposure(spark, tables).toPandas()
    cities = exposure.city_exposure_gap(spark, tables).toPandas().set_index(["region_id", "month"])
    assert not wards.duplicated(["region_id", "part_id", "month"]).any() and cities.index.is_unique
    single = wards.groupby(["region_id", "month"]).filter(lambda g: len(g) == 1).set_index(["region_id", "month"])
    assert len(single) and (single["population"] > 0).any()
    both = single.join(cities, rsuffix="_city")
    assert both["population"].tolist() == pytest.approx(both["population_city"].tolist())
    assert both["exposure_pm25"].dropna().tolist() == pytest.approx(both["exposure_pm25_city"].dropna().tolist())
    gap = cities.dropna(subset=["gap"])
    assert (gap["gap"] - (gap["exposure_pm25"] - gap["station_pm25"])).abs().max() == pytest.approx(0) and (cities["n_stations"] >= 0).all()


def test_months_of_a_cell_move_once(spark, capsys):
    """Choosing the first grid and joining the people take one shuffle of the PM2.5 cells, not two."""
    cell = "region_id string, grid_id string, row int, col int, value double"
    pm25 = spark.createDataFrame([("r", g, 0, 0, v, m) for g, v, m in (("b", 9.0, 1), ("a", 5.0, 1), ("a", 7.0, 2))], f"{cell}, month int")
    found = exposure.with_people(pm25, spark.createDataFrame([("r", "p", 0, 0, 3.0), ("r", "p", 0, 1, 4.0)], cell))
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert sorted((r.month, r.pm25, r.people) for r in found.collect()) == [(1, 5.0, 3.0), (2, 7.0, 3.0)]
