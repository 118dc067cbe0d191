"""Row-level audit flags: they mark bad records and never drop them.

Each flag is a boolean column that is never NULL. Checks on absent columns follow
fixed defaults so a partial table still validates: a missing-value check over
absent columns flags every row, a range check on an absent column flags none, and
a box check with an absent coordinate flags every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLAG_PREFIX = "_flag_"


def flag_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when any listed column that exists is NULL; all true when none exists."""
    existing = [c for c in cols if c in df.columns]
    if not existing:
        return F.lit(True)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in existing])


def flag_out_of_range(df: DataFrame, col: str, vmin: float, vmax: float) -> Column:
    """True when the value is NULL or outside [vmin, vmax]; all false when the column is absent."""
    if col not in df.columns:
        return F.lit(False)
    v = F.col(col)
    return F.coalesce(~v.between(F.lit(vmin), F.lit(vmax)), F.lit(True))


def flag_out_of_bbox(df: DataFrame, lat_col: str, lon_col: str, bbox: dict) -> Column:
    """True when a coordinate is NULL or outside the inclusive box; all true when one is absent."""
    if lat_col not in df.columns or lon_col not in df.columns:
        return F.lit(True)
    lat, lon = F.col(lat_col), F.col(lon_col)
    inside = lat.between(F.lit(bbox["lat_min"]), F.lit(bbox["lat_max"])) & lon.between(
        F.lit(bbox["lon_min"]), F.lit(bbox["lon_max"])
    )
    return F.coalesce(~inside, F.lit(True))


def add_duplicate_flag(df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``name``: true for every row after the first, in ``order_by`` order, with equal keys.

    NULL keys equal each other. Of exact copies of the first row one stays unflagged. Uses the key
    columns that exist; all false when none does.

    One key may hold most rows, so its rows are never sorted together: each task's rows of a key are
    ranked by themselves, and only the first of every task are then compared with each other.
    """
    existing = [k for k in keys if k in df.columns]
    if not existing:
        return df.withColumn(name, F.lit(False))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    in_task = Window.partitionBy(*existing, "_task").orderBy(*order)
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn("_later", F.row_number().over(in_task) > 1)
    # Later rows are flagged already; they stay in groups of their own task.
    among_firsts = Window.partitionBy(*existing, F.when(F.col("_later"), F.col("_task"))).orderBy(*order)
    return ranked.withColumn(name, F.col("_later") | (F.row_number().over(among_firsts) > 1)).drop("_task", "_later")


def first_of_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Only the rows that ``add_duplicate_flag`` leaves unflagged, for jobs that don't use the others.

    Spark drops the later rows of each task before the shuffle, so here too no task sorts all rows of a
    frequent key, and the rows are shuffled once.
    """
    existing = [k for k in keys if k in df.columns]
    if not existing:
        return df
    order = Window.partitionBy(*existing).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") == 1).drop("_place")


def flag_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(FLAG_PREFIX)]


def any_flag(df: DataFrame) -> Column:
    flags = flag_columns(df)
    if not flags:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(c) for c in flags])


def mask_range(value: Column, vmin: float, vmax: float) -> Column:
    """The value when it lies in [vmin, vmax], else NULL (NULL stays NULL)."""
    return F.when(value.between(F.lit(vmin), F.lit(vmax)), value)
