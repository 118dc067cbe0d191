"""CSV files as downloaded: splitting into records, and the same readings delivered as JSON lines."""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from gridalign.plans import readings
from gridalign.sources.csv_files import csv_records


@pytest.mark.parametrize(
    ("content", "records"),
    [
        ("a,b\n1,2\n", [["a", "b"], ["1", "2"]]),
        ("\ufeffa,b\r\n\r\n \n1,\r\n", [["a", "b"], ["1", ""]]),
        ('a\n"x, ""y""\r\nz"\n""', [["a"], ['x, "y"\r\nz'], [""]]),
        ('5" pipe, b ,', [['5" pipe', " b ", ""]]),
        ('a,"never closed\n1,2', [["a", "never closed\n1,2"]]),
        ("", []),
    ],
)
def test_records(content, records):
    assert list(csv_records(content)) == records


def test_long_fields_are_whole():
    long = 'say ""so"", ' * 200_000
    assert list(csv_records(f'a,"{long}"\n')) == [["a", long.replace('""', '"')]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_files_load_as_the_same_readings_in_json(spark, request, tmp_path, which):
    files = readings.read_table(spark, request.getfixturevalue(which), "csv_files")
    lines, headers = [], {}
    for name, content in files.select("file_name", "content").collect():
        rows = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
        headers[name] = rows[0]
        lines += [(name, i, json.dumps(dict(zip(rows[0], [x or None for x in r])))) for i, r in enumerate(rows[1:], 1)]
    expected, _ = readings.ingest_json_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), str(tmp_path / "json"))
    found = readings.ingest_csv_files(files, str(tmp_path / "csv"))
    plain = found.drop("missing_required").withColumnRenamed("record_no", "line_no")
    assert plain.columns == expected.columns and plain.count() == expected.count() > 0
    assert plain.exceptAll(expected).isEmpty()
    missing = {r.file_name: r.missing for r in spark.read.parquet(str(tmp_path / "csv/csv_missing_columns")).collect()}
    assert set(missing) == set(headers)
    per_file = found.groupBy("file_name").agg(F.collect_set("missing_required").alias("m")).collect()
    assert all(r.m == [missing[r.file_name]] for r in per_file)


def test_missing_columns_of_files_without_readings(spark, tmp_path):
    # made-up downloads: headers only, and an empty file
    files = spark.createDataFrame([("h", "Location,LAT,lng,Value\n"), ("e", ""), ("n", None)], "file_name string, content string")
    assert readings.ingest_csv_files(files, str(tmp_path)).isEmpty()
    missing = {r.file_name: r.missing for r in spark.read.parquet(str(tmp_path / "csv_missing_columns")).collect()}
    everything = ["location_id", "latitude", "longitude", "parameter", "value", "date"]
    assert missing == {"h": ["parameter", "date"], "e": everything, "n": everything}
