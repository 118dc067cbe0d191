"""Monthly aggregation of ground readings.

Distinct reporting days are counted with a 31-bit day mask per station-month
(``bit_or`` of ``1 << (day - 1)``), so every aggregate here is an ordinary
partial-then-final aggregation with map-side combine: a hot station costs one
small partial row per task and month, never a distinct-expand or a gathered group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.parse import days_in_month, month_start, utc_day


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day) - 1)


def monthly_completeness(df: DataFrame, group_col: str = "location_id", date_col: str = "date") -> DataFrame:
    """Per group and UTC month: distinct days with a reading, the month's length and their ratio.

    Rows with a NULL group or time are left out; an absent column gives no rows.
    """
    if group_col not in df.columns or date_col not in df.columns:
        return df.sparkSession.createDataFrame(
            [], f"{group_col} string, month date, days_reported bigint, days_in_month int, completeness double"
        )
    day = utc_day(F.col(date_col))
    rows = df.filter(F.col(group_col).isNotNull() & F.col(date_col).isNotNull()).select(
        F.col(group_col), month_start(day).alias("month"), _day_bit(day).alias("_bit")
    )
    agg = rows.groupBy(group_col, "month").agg(F.bit_count(F.bit_or("_bit")).cast("long").alias("days_reported"))
    return agg.withColumn("days_in_month", days_in_month(F.col("month"))).withColumn(
        "completeness", F.col("days_reported") / F.col("days_in_month")
    )


def monthly_means(
    usable: DataFrame,
    min_completeness: float = config.MIN_MONTHLY_COMPLETENESS,
    order_cols=("source_file", "line_no"),
) -> DataFrame:
    """Per station and UTC month of clean readings: mean, days, first coordinates, completeness.

    The mean is over readings, not days. ``latitude`` and ``longitude`` are each the
    first non-NULL value in file order. ``reliable`` marks months at or above the
    threshold and filters nothing.

    Two aggregation steps: per (station, month, file) with numeric orderings only,
    which Spark runs as a hash aggregate with map-side combine over all rows; then
    per (station, month) over those much fewer partial rows, where the first
    coordinates are picked by file name.
    """
    file_col, line_col = order_cols
    day = utc_day(F.col("date"))
    rows = usable.select(
        "location_id",
        month_start(day).alias("month"),
        F.col(file_col).alias("_file"),
        F.col(line_col).cast("long").alias("_line"),
        _day_bit(day).alias("_bit"),
        "value",
        "latitude",
        "longitude",
    )
    per_file = rows.groupBy("location_id", "month", "_file").agg(
        F.sum("value").alias("_sum"),
        F.count("value").alias("_n"),
        F.bit_or("_bit").alias("_bits"),
        F.min_by("latitude", F.when(F.col("latitude").isNotNull(), F.col("_line"))).alias("_lat"),
        F.min_by("longitude", F.when(F.col("longitude").isNotNull(), F.col("_line"))).alias("_lon"),
    )
    agg = per_file.groupBy("location_id", "month").agg(
        (F.sum("_sum") / F.sum("_n")).alias("mean_pm25"),
        F.bit_count(F.bit_or("_bits")).cast("long").alias("days_reported"),
        F.min_by("_lat", F.when(F.col("_lat").isNotNull(), F.col("_file"))).alias("latitude"),
        F.min_by("_lon", F.when(F.col("_lon").isNotNull(), F.col("_file"))).alias("longitude"),
    )
    return (
        agg.withColumn("days_in_month", days_in_month(F.col("month")))
        .withColumn("completeness", F.col("days_reported") / F.col("days_in_month"))
        .withColumn("reliable", F.col("completeness") >= F.lit(min_completeness))
    )


def reading_audit_totals(
    flagged: DataFrame,
    flags=("_flag_missing_core", "_flag_out_of_bbox", "_flag_out_of_range", "_flag_duplicate"),
    threshold: float = config.MIN_MONTHLY_COMPLETENESS,
) -> DataFrame:
    """One row of totals over flagged readings: rows, each flag's count and low-completeness months.

    One aggregation per station-month (with map-side combine), then a single-row
    roll-up, so the flag counts and the completeness check share one scan and one
    shuffle.
    """
    day = utc_day(F.col("date"))
    eligible = F.col("location_id").isNotNull() & F.col("date").isNotNull()
    rows = flagged.select(
        F.col("location_id"),
        month_start(day).alias("month"),
        eligible.alias("_eligible"),
        F.when(eligible, _day_bit(day)).alias("_bit"),
        *[F.col(f) for f in flags],
    )
    per_month = rows.groupBy("location_id", "month", "_eligible").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_count(F.bit_or("_bit")).alias("_days"),
        *[F.count_if(F.col(f)).alias(f) for f in flags],
    )
    completeness = F.col("_days") / days_in_month(F.col("month"))
    return per_month.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        *[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in flags],
        F.count_if(F.col("_eligible") & (completeness < F.lit(threshold))).cast("long").alias("n_below"),
        F.count_if(F.col("_eligible")).cast("long").alias("n_station_months"),
    )


def low_completeness_summary(flagged: DataFrame, threshold: float = config.MIN_MONTHLY_COMPLETENESS) -> DataFrame:
    """Station-months below the completeness threshold, all station-months, and the share of readings."""
    t = reading_audit_totals(flagged, flags=(), threshold=threshold)
    pct = F.when(F.col("n_rows") > 0, F.round(F.lit(100.0) * F.col("n_below") / F.col("n_rows"), 1))
    return t.select("n_below", "n_station_months", pct.alias("pct_of_readings"))
