"""How satellite PM2.5 deviates from ground readings, learnt from months in which a station has both.

Ground values follow a line in the satellite value that all regions share. What a region, and then a month
of it, still deviates from the line is added in proportion to the station-months that show it, so that a
few stations shift a city a little and a month without stations keeps the city's own shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHRINKAGE = 10.0  # station-months that count as much as the assumption of no further deviation
FOLDS = 5
SLICE_BITS = 10


def site_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, from 0: equal for all rows of a place (latitude, longitude), and as many places in each as possible.

    Places are numbered in the order of a hash of their coordinates, by slices of it side by side.
    """
    place = ["latitude", "longitude"]
    sites = rows.select(*place).distinct().withColumn("_order", F.xxhash64(*place))
    sites = sites.withColumn("_slice", F.shiftright("_order", 64 - SLICE_BITS))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each slice
    slices = sites.groupBy("_slice").count().select("_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy("_order", *place)) - 1
    numbered = sites.withColumn("_within", within).join(slices, "_slice")
    fold = ((F.col("_ahead") + F.col("_within")) % folds).cast("int").alias("fold")
    return rows.join(numbered.select(*place, fold), place).select(*rows.columns, "fold")


def learn_bias(pairs: DataFrame, places: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``slope`` and ``offset`` that turn satellite into ground values, for each of ``places(model, region_id, month)``.

    ``pairs(model, region_id, month, satellite_pm25, ground_pm25)`` are learnt from, each model by itself.
    Without pairs, or with a single satellite value, the slope is 1.
    """
    x, y = F.col("satellite_pm25"), F.col("ground_pm25")
    lines = pairs.groupBy("model").agg(F.coalesce(F.regr_slope(y, x), F.lit(1.0)).alias("slope"), F.avg(x).alias("_x"), F.avg(y).alias("_y"))
    lines = lines.select("model", "slope", (F.col("_y") - F.col("slope") * F.col("_x")).alias("_level"))
    # From here on there is one row for each region and month.
    months = pairs.groupBy("model", "region_id", "month").agg(F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_x"), F.sum(y).alias("_y"))
    off_line = F.col("_y") - F.col("slope") * F.col("_x") - F.col("_level") * F.col("_n")
    months = months.join(lines, "model").select("model", "region_id", "month", "_n", off_line.alias("_off"))
    regions = months.groupBy("model", "region_id").agg((F.sum("_off") / (F.sum("_n") + shrinkage)).alias("_region"))
    found = places.join(lines, "model", "left").join(regions, ["model", "region_id"], "left").join(months, ["model", "region_id", "month"], "left")
    monthly = (F.col("_off") - F.col("_n") * F.col("_region")) / (F.col("_n") + shrinkage)
    offset = sum((F.coalesce(part, F.lit(0.0)) for part in (F.col("_region"), monthly)), F.coalesce("_level", F.lit(0.0)))
    return found.select("model", "region_id", "month", F.coalesce("slope", F.lit(1.0)).alias("slope"), offset.alias("offset"))


def corrected(satellite: Column) -> Column:
    """The ground value expected under ``satellite``, by the row's ``slope`` and ``offset``; never below 0."""
    return F.when(satellite.isNotNull(), F.greatest(F.col("slope") * satellite + F.col("offset"), F.lit(0.0)))


def held_out_errors(rows: DataFrame, folds: int = FOLDS, shrinkage: float = SHRINKAGE) -> DataFrame:
    """For each fold, the root mean square error of satellite values before and after a correction learnt from the others."""
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda k: k != F.col("fold")))
    places = rows.select(F.col("fold").alias("model"), "region_id", "month").distinct()
    model = learn_bias(rows.withColumn("model", others), places, shrinkage).withColumnRenamed("model", "fold")

    def rmse(value: Column) -> Column:
        return F.sqrt(F.avg((value - F.col("ground_pm25")) ** 2))

    return rows.join(model, ["fold", "region_id", "month"]).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        rmse(F.col("satellite_pm25")).alias("rmse_satellite"),
        rmse(corrected(F.col("satellite_pm25"))).alias("rmse_corrected"),
    )
