"""Ground readings delivered as JSON lines whose key names differ by file.

Keys resolve per file, as headers do for a table: a key normalises by trimming
blanks and lower-casing, and for each canonical field the first alias present in
the file wins. The resolution is computed with one aggregation over the keys of
all lines. It has few rows for each file, so once it is written Spark broadcasts it
to the lines rather than shuffling them by file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config

FIELDS = tuple(config.READING_ALIASES)


def _alias_table(spark, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    rows = [
        (field, fi, alias, ai)
        for fi, (field, names) in enumerate(aliases.items())
        for ai, alias in enumerate(names)
    ]
    return spark.createDataFrame(rows, "field string, field_ord int, alias string, alias_rank int")


def key_positions(lines: DataFrame) -> DataFrame:
    """Each distinct key of each file with the (line, position) where it first appears."""
    keys = lines.select(
        "file_name", "line_no", F.posexplode(F.json_object_keys(F.col("line"))).alias("pos", "key")
    )
    return keys.groupBy("file_name", "key").agg(F.min(F.struct("line_no", "pos")).alias("first_seen"))


def resolve_json_keys(lines: DataFrame, aliases: Mapping[str, Sequence[str]] = config.READING_ALIASES) -> DataFrame:
    """One row per (file_name, field): the original key feeding it and its normalised alias.

    Among keys normalising to the winning alias, the last in order of first
    appearance is the source key. Unresolved fields have NULL ``source_key``.
    """
    spark = lines.sparkSession
    alias_tab = _alias_table(spark, aliases)
    seen = key_positions(lines).withColumn("norm", F.lower(F.trim(F.col("key"), F.lit(" \t\r\n"))))
    hits = seen.join(F.broadcast(alias_tab), seen["norm"] == alias_tab["alias"])
    rank = F.struct((-F.col("alias_rank")).alias("r"), F.col("first_seen").alias("s"))
    best = hits.groupBy("file_name", "field").agg(
        F.max_by("key", rank).alias("source_key"), F.max_by("alias", rank).alias("alias")
    )
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(i).alias("field_ord")) for i, f in enumerate(aliases)])
    files = lines.select("file_name").distinct().select("file_name", F.inline(fields))
    return files.join(best, ["file_name", "field"], "left").select(
        "file_name", "field", "field_ord", "source_key", "alias"
    )


def missing_fields(resolution: DataFrame, required: Sequence[str] = config.READING_REQUIRED) -> DataFrame:
    """Per file, the required fields without a source key, in required order."""
    per_file = resolution.groupBy("file_name").agg(
        *[F.max(F.when(F.col("field") == f, F.col("source_key"))).alias(f) for f in required],
    )
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in required]))
    return per_file.select("file_name", missing.alias("missing"))


def canonical_json_readings(lines: DataFrame, resolution: DataFrame) -> DataFrame:
    """Lines as canonical text fields plus ``_keyed``, the fields their file has a key for.

    Each field is read from the one key that ``resolution`` names for the whole file; a line
    without that key has NULL there. JSON numbers arrive as their text, so numbers and numeric
    strings parse alike.
    """
    source = F.when(F.col("source_key").isNotNull(), F.struct("field", "source_key"))
    per_file = resolution.groupBy("file_name").agg(F.map_from_entries(F.collect_list(source)).alias("_source"))
    parsed = lines.select(
        "file_name", "line_no", F.map_entries(F.from_json(F.col("line"), "map<string,string>")).alias("_entries")
    )

    def value(field: str):
        key = F.col("_source")[field]
        return F.try_element_at(F.filter("_entries", lambda e: e["key"] == key), F.lit(-1))["value"]

    fields = [value(f).alias(f) for f in FIELDS]
    joined = parsed.join(per_file, "file_name", "left")
    return joined.select("file_name", "line_no", *fields, F.map_keys("_source").alias("_keyed"))
