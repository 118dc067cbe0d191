"""Audit metrics as long tables: one row per (source, metric), in report order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .temporal import reading_audit_totals

METRIC_SCHEMA = "source string, ordinal int, metric string, value bigint, pct double"


def _pct(value: Column, total: Column, digits: int = 1) -> Column:
    return F.when(total > 0, F.round(F.lit(100.0) * value / total, digits))


def _metric_rows(totals: DataFrame, source: str, rows: Sequence[tuple[str, Column, bool]]) -> DataFrame:
    """Turn a one-row totals frame into ordered metric rows (1-based ordinal)."""
    n_in = F.col("n_rows")
    structs = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(name).alias("metric"),
            value.cast("long").alias("value"),
            (_pct(value, n_in) if with_pct else F.lit(None).cast("double")).alias("pct"),
        )
        for i, (name, value, with_pct) in enumerate(rows)
    ]
    return totals.select(F.lit(source).alias("source"), F.inline(F.array(*structs)))


def station_flag_counts(flagged: DataFrame, flags: Sequence[str], source: str = config.SOURCE_STATIONS) -> DataFrame:
    """Records in and out, the count and share of each flag, and the flag total."""
    totals = flagged.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(f)).alias(f) for f in flags]
    )
    total_flags = sum((F.col(f) for f in flags), F.lit(0))
    rows = [("records_in", F.col("n_rows"), False), ("records_out", F.col("n_rows"), False)]
    rows += [(f, F.col(f), True) for f in flags]
    rows += [("total_flags", total_flags, False)]
    return _metric_rows(totals, source, rows)


def reading_flag_counts(
    flagged: DataFrame,
    flags: Sequence[str],
    threshold: float = config.MIN_MONTHLY_COMPLETENESS,
    source: str = config.SOURCE_READINGS,
) -> DataFrame:
    """As ``station_flag_counts``, plus the station-months below the completeness threshold.

    That count is shown as a share of readings. ``total_flags`` sums the four flag
    counts, so a row with two flags counts twice.
    """
    totals = reading_audit_totals(flagged, flags=tuple(flags), threshold=threshold)
    total_flags = sum((F.col(f) for f in flags), F.lit(0))
    rows = [("records_in", F.col("n_rows"), False), ("records_out", F.col("n_rows"), False)]
    rows += [(f, F.col(f), True) for f in flags]
    rows += [("station_months_below_completeness_threshold", F.col("n_below"), True)]
    rows += [("total_flags", total_flags, False)]
    return _metric_rows(totals, source, rows)


def key_concern(candidates: DataFrame) -> DataFrame:
    """Per source, the candidate with the greatest value; ties go to the lower ordinal.

    ``candidates`` has source, kind, n_records, ordinal, metric and value columns.
    A zero value can still be the concern.
    """
    w = Window.partitionBy("source").orderBy(F.col("value").desc(), F.col("ordinal").asc())
    ranked = candidates.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return ranked.select(
        "source",
        "kind",
        F.col("n_records").cast("long").alias("n_records"),
        F.col("metric").alias("concern"),
        F.col("value").cast("long").alias("concern_value"),
    )
