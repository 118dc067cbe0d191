"""Ground readings in CSV files as downloaded: headers differ by file, and quoted fields may hold line breaks.

Files are split into records in the tasks that read them. What a file's headers mean is then worked out
once for each file, by the rules that JSON keys follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .columns import column_place

FIELD = re.compile(r'(?:"([^"]*+(?:""[^"]*+)*+)(?:"|\Z))?([^,\n]*+)(,|\n|\Z)')
BATCH_RECORDS = 10_000


def csv_records(content: str) -> Iterator[list[str]]:
    """The records of a comma-separated text, its headers first; blank lines and a byte order mark are left out."""
    text, at = content.removeprefix("\ufeff"), 0
    cells: list[str] = []
    while at < len(text) or cells:
        field = FIELD.match(text, at)
        quoted, rest, end = field.groups()
        at = field.end()
        cells.append((quoted or "").replace('""', '"') + (rest if end == "," else rest.removesuffix("\r")))
        if end != ",":
            if len(cells) > 1 or quoted is not None or cells[0].strip():
                yield cells
            cells = []


def read_records(files: DataFrame) -> DataFrame:
    """(file_name, record_no, cells) of ``files(file_name, content)``; record 0 holds a file's headers."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, content in zip(files["file_name"], files["content"]):
                for part in batched(enumerate(csv_records(content or "")), BATCH_RECORDS):
                    numbers, cells = zip(*part)
                    yield pd.DataFrame({"file_name": name, "record_no": numbers, "cells": cells})

    return files.select("file_name", "content").mapInPandas(split, "file_name string, record_no long, cells array<string>")


def file_columns(files: DataFrame, records: DataFrame) -> DataFrame:
    """For each file the place of every field's column, as ``_at_`` and the field, and ``_keyed``, the fields that have one."""
    names = F.transform("cells", lambda c: F.lower(F.trim(c, F.lit(" \t\r\n"))))
    places = {f: column_place(names, aliases) for f, aliases in config.READING_ALIASES.items()}
    headers = records.filter("record_no = 0").select("file_name", *(p.alias(f"_at_{f}") for f, p in places.items()))
    found = files.select("file_name").join(headers, "file_name", "left")
    return found.withColumn("_keyed", F.array_compact(F.array(*(F.when(F.col(f"_at_{f}").isNotNull(), F.lit(f)) for f in places))))


def missing_required(required: Sequence[str] = config.READING_REQUIRED):
    """The required fields that are not in ``_keyed``, in required order."""
    return F.array_except(F.array(*map(F.lit, required)), F.col("_keyed"))


def canonical_records(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Readings as canonical text fields; empty and absent fields are NULL."""
    fields = [F.nullif(F.get("cells", F.col(f"_at_{f}")), F.lit("")).alias(f) for f in config.READING_ALIASES]
    return records.filter("record_no > 0").join(columns, "file_name").select("file_name", "record_no", *fields, "_keyed")
