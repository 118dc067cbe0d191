"""Monthly rasters dated by the names in a made-up folder listing."""

import datetime

from gridalign.operators.raster import date_raster_files
from gridalign.plans.rasters import count_skipped
from gridalign.sources.sinks import write_table

NAMES = ["a/pm25_2023-07.tif", "a/run2_20241127.tiff", "a/pm25_2023-19.tif", "a/climatology.tif", "2024-01/mean.tif", "a/pm25_2023-07.TIF"]


def listing(spark, tmp_path):
    return write_table(spark.createDataFrame(list(enumerate(NAMES)), "file_id long, path string"), str(tmp_path / "files"))


def test_files_without_a_month_are_undated(spark, tmp_path):
    found = {r.file_id: (r.month, r.status) for r in date_raster_files(listing(spark, tmp_path)).collect()}
    assert found == {
        0: (datetime.date(2023, 7, 1), "dated"),
        1: (datetime.date(2024, 11, 1), "dated"),
        2: (None, "invalid"),
        3: (None, "undated"),
        4: (None, "undated"),
    }


def test_skipped_files_are_counted_by_status(spark, tmp_path):
    found = count_skipped(date_raster_files(listing(spark, tmp_path))).collect()
    assert {r.status: r.n_files for r in found} == {"invalid": 1, "undated": 2}
