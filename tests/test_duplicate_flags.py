"""Duplicate flags where one key holds most rows, with NULL keys and exact copies."""

from pyspark.sql import functions as F

from gridalign.operators.quality import add_duplicate_flag, first_of_duplicates


def test_one_row_of_a_hot_key_stays_unflagged(spark):
    rows = spark.range(0, 20_000, numPartitions=16).select(
        F.when(F.col("id") % 10 != 0, F.lit("busy")).otherwise(F.concat(F.lit("s"), F.col("id") % 700)).alias("station"),
        (F.lit(20_000) - F.col("id")).alias("line"),
    )
    found = add_duplicate_flag(rows, "again", ["station", "absent"], ["line"])
    assert found.columns == ["station", "line", "again"]
    expected = {r.station: r.line for r in rows.groupBy("station").agg(F.min("line").alias("line")).collect()}
    first = found.filter("NOT again").collect()
    assert {r.station: r.line for r in first} == expected and len(first) == len(expected)
    assert found.count() == 20_000


def test_null_keys_are_alike_and_one_copy_stays(spark):
    rows = [(None, 1), (None, 1), (None, 0), ("a", 5), ("a", 5), ("b", None), ("b", 2)]
    df = spark.createDataFrame(rows, "station string, line int").repartition(4)
    found = add_duplicate_flag(df, "again", ["station"], ["line"]).collect()
    assert sorted(((r.station, r.line) for r in found if not r.again), key=str) == [("a", 5), ("b", None), (None, 0)]
    assert len(found) == len(rows)


def test_no_task_gets_most_rows_of_a_hot_key(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = spark.range(0, 8_000, numPartitions=64).select(F.lit("busy").alias("station"), F.col("id").alias("line"))
        found = add_duplicate_flag(rows, "again", ["station"], ["line"])
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sum(sizes) == 8_000 and max(sizes) < 4_000


def test_without_key_columns_nothing_repeats(spark):
    df = spark.createDataFrame([(1,), (1,)], "line int")
    assert [r.again for r in add_duplicate_flag(df, "again", ["station"], ["line"]).collect()] == [False, False]


def test_firsts_are_the_unflagged_rows_after_one_shuffle(spark):
    rows = spark.range(0, 9_000, numPartitions=16).select(
        F.when(F.col("id") % 3 != 0, F.lit("busy")).when(F.col("id") % 5 != 0, (F.col("id") % 70).cast("string")).alias("station"),
        (F.col("id") * 7 % 4_001).alias("line"),
    )
    firsts = first_of_duplicates(rows, ["station", "absent"], ["line"])
    assert firsts.columns == rows.columns
    expected = add_duplicate_flag(rows, "again", ["station"], ["line"]).filter("NOT again").drop("again")
    assert sorted(map(tuple, firsts.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    plan = firsts._jdf.queryExecution().sparkPlan().toString(), firsts._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[0] and plan[1].split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
