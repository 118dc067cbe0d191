"""Who breathes what: satellite PM2.5 weighted by the people who live under it.

The jobs read the rasters and boundaries of cities and of the towns around them. ``exposed_cells`` pairs
the aligned PM2.5 of a region with its scaled population; wards and regions then add up their cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geometry as G
from ..operators import overlap
from ..session import work_dir
from ..sources.sinks import write_table
from ..sources.tables import CITIES_AND_TOWNS, Deliveries
from . import alignment as A
from . import regions as RG


def one_grid_each(cells: DataFrame, key) -> DataFrame:
    """Where several source grids cover a cell, the value of the first grid by name, as station samples take it."""
    return cells.groupBy(*key).agg(F.min_by("value", "grid_id").alias("value"))


def with_people(pm25: DataFrame, people: DataFrame) -> DataFrame:
    """(region_id, row, col, month, pm25, people) of the cells that both grids have a value in.

    All months of a cell are brought to one place, where choosing the grid and the join both find them.
    """
    place = ["region_id", "row", "col"]
    people = one_grid_each(people.repartition(*place), place)
    pm25 = one_grid_each(pm25.repartition(*place), [*place, "month"])
    return pm25.withColumnRenamed("value", "pm25").join(people.withColumnRenamed("value", "people"), place)


def exposed_cells(spark: SparkSession, tables: Deliveries, r: A.Regions, out_dir: str) -> DataFrame:
    """``with_people`` for all mask cells, on the uncropped grid."""
    people = A.scaled_population(spark, tables, r.grids, out_dir)[0]
    return with_people(A.warp_concentration(spark, tables, r.grids, r.mask), G.cells_in_spans(people, r.mask))


def exposure(cells: DataFrame, places: DataFrame, key) -> DataFrame:
    """Population and its mean PM2.5 for each of ``places`` (key); 0 and NULL where no cell has both values."""
    sums = cells.groupBy(*key).agg(F.sum("people").alias("_people"), F.sum(F.col("people") * F.col("pm25")).alias("_dose"))
    found = places.join(sums, list(key), "left")
    population = F.coalesce("_people", F.lit(0.0))
    return found.withColumns(
        {"population": population, "exposure_pm25": F.when(population > 0, F.col("_dose") / population)}
    ).drop("_people", "_dose")


def ward_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted satellite PM2.5 of every ward and month, to find the worst exposed wards of each city.

    Wards overlap, so a cell may count in several.
    """
    tables, out = Deliveries(tables_dir, CITIES_AND_TOWNS), work_dir(spark, "ward_exposure")
    r = A.regions_of(spark, tables, out_dir=out)
    cells = write_table(exposed_cells(spark, tables, r, out), f"{out}/exposed_cells")
    wards = r.parts.select("region_id", "part_id", "name").join(A.region_months(spark, tables), "region_id")
    in_ward = RG.ward_mask(r.parts, r.grids)
    found = exposure(cells.join(in_ward, ["region_id", "row", "col"]), wards, ("region_id", "part_id", "month"))
    return found.select("region_id", "part_id", "name", "month", "population", "exposure_pm25")


def exposure_gap(spark: SparkSession, tables: Deliveries, out_dir: str) -> DataFrame:
    """Each region's population-weighted PM2.5 against the mean of its stations, by month; written to ``out_dir``.

    A positive gap means that the stations understate what people breathe.
    """
    stations = write_table(A.align_stations(spark, tables, out_dir=out_dir), f"{out_dir}/station_months")
    cells = with_people(*A.aligned_grids(spark, out_dir))
    months = spark.read.parquet(f"{out_dir}/grids").select("region_id").join(A.region_months(spark, tables), "region_id")
    reported = stations.filter(F.col("ground_pm25").isNotNull()).groupBy("region_id", "month")
    reported = reported.agg(F.count(F.lit(1)).alias("n_stations"), F.avg("ground_pm25").alias("station_pm25"))
    found = exposure(cells, months, ("region_id", "month")).join(reported, ["region_id", "month"], "left")
    found = found.select(
        "region_id",
        "month",
        "population",
        "exposure_pm25",
        F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
        "station_pm25",
        (F.col("exposure_pm25") - F.col("station_pm25")).alias("gap"),
    )
    return write_table(found, f"{out_dir}/exposure_gap")


def city_exposure_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exposure gap of every city and town, in a new folder below the shared one; ``exposure_gap`` takes a folder."""
    return exposure_gap(spark, Deliveries(tables_dir, CITIES_AND_TOWNS), work_dir(spark, "city_exposure_gap"))


def split_changes(station_months: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each region's change of reported PM2.5 since the month before, split by which stations reported in both.

    ``same_station_change`` is the mean change of stations that report in both months; ``network_effect``
    is the rest, which comes from stations joining or leaving. Months whose previous month is not among
    ``gaps`` (see ``exposure_gap``) are left out.
    """
    reported = station_months.filter(F.col("ground_pm25").isNotNull())
    # Every value counts in its own month and, as the one before, in the next.
    uses = F.array(
        F.struct("month", F.col("ground_pm25").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("now"), F.col("ground_pm25").alias("before")),
    )
    pairs = reported.select("region_id", "registry_file", "sheet_row", F.inline(uses))
    pairs = pairs.groupBy("region_id", "month", "registry_file", "sheet_row").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    here, there = F.col("now").isNotNull(), F.col("before").isNotNull()
    stations = pairs.groupBy("region_id", "month").agg(
        F.avg(F.col("now") - F.col("before")).alias("same_station_change"),
        F.count_if(here & there).alias("n_both"),
        F.count_if(here & ~there).alias("n_joined"),
        F.count_if(there & ~here).alias("n_left"),
    )
    before = gaps.select("region_id", F.add_months("month", 1).alias("month"), F.col("station_pm25").alias("_station"), F.col("exposure_pm25").alias("_exposure"))
    found = gaps.join(before, ["region_id", "month"]).join(stations, ["region_id", "month"], "left")
    change = F.col("station_pm25") - F.col("_station")
    return found.select(
        "region_id",
        "month",
        change.alias("reported_change"),
        "same_station_change",
        (change - F.col("same_station_change")).alias("network_effect"),
        (F.col("exposure_pm25") - F.col("_exposure")).alias("exposure_change"),
        *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_both", "n_joined", "n_left")),
    )


def explain_reported_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a city's reported PM2.5 moved because its air changed or because its stations did."""
    out = work_dir(spark, "explain_reported_change")
    gaps = exposure_gap(spark, Deliveries(tables_dir, CITIES_AND_TOWNS), out)
    return split_changes(spark.read.parquet(f"{out}/station_months"), gaps)


def people_under_cells(people: DataFrame, population_grids: DataFrame, satellite_grids: DataFrame) -> DataFrame:
    """People living under each satellite cell, for every pair of grids of one region.

    People live evenly spread over their population cell, so a satellite cell gets the part of them that
    its shared area is of the cell. Every cell of a satellite grid has a row, with 0 where nobody lives.
    """

    def named(grids: DataFrame, name: str, prefix: str) -> DataFrame:
        known = grids.dropna(subset=["a", "c", "e", "f", "width", "height"]).filter((F.col("a") != 0) & (F.col("e") != 0))
        return known.select("region_id", F.col("grid_id").alias(name), *[F.col(n).alias(prefix + n) for n in ("a", "c", "e", "f", "width", "height")])

    pairs = named(population_grids, "population_grid_id", "p_").join(named(satellite_grids, "concentration_grid_id", "s_"), "region_id")
    own = people.filter(F.col("value").isNotNull()).withColumnRenamed("grid_id", "population_grid_id")
    placed = overlap.between_degree_grids(own.join(pairs, "population_grid_id"), "p_", "s_").drop("row", "col")
    shared = overlap.overlaps(placed, "s_width", "s_height").withColumnsRenamed({"t_row": "row", "t_col": "col"})
    key = ["region_id", "population_grid_id", "concentration_grid_id", "row", "col"]
    # Empty cells join the sum as zeros, which takes one shuffle instead of a join.
    rows = pairs.withColumn("row", F.explode(F.sequence(F.lit(0), F.col("s_height") - 1)))
    cells = rows.withColumn("col", F.explode(F.sequence(F.lit(0), F.col("s_width") - 1)))
    found = shared.select(*key, (F.col("share") * F.col("value")).alias("people")).unionByName(cells.select(*key, F.lit(0.0).alias("people")))
    return found.groupBy(*key).agg(F.sum("people").alias("population"))


def population_under_satellite_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People under each satellite cell, so that exposure can be weighed at the satellite's own resolution."""
    tables = Deliveries(tables_dir, CITIES_AND_TOWNS)
    people = RG.masked_population_cells(spark, tables)
    return people_under_cells(people, RG.population_grids(spark, tables), RG.concentration_grids(spark, tables))
