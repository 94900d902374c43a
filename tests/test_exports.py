"""CSV unloads read back equal the panel and the cleaned trips; bad lines are rejected."""

import os

import pytest

from hourcast.plans import exports, reference_sql
from hourcast.session import local_path, new_run_folder
from hourcast.sources.csv_io import bad_csv_lines, read_series_csv
from sqlcompare import assert_same, duck

BAD_LINES = ["48,not-a-time,4", "48", ",,", "48,2024-01-01 00:00:00,3,9"]


@pytest.mark.parametrize("name", ["export_hourly_csv", "read_hourly_csv", "export_trips_csv"])
def test_export_round_trip(spark, odd_dir, name):
    sql = getattr(reference_sql, name.upper() + "_SQL")
    assert_same(getattr(exports, name)(spark, odd_dir), duck(odd_dir, sql))


def test_single_file_without_header(spark, sf001):
    folder = exports._unload_panel(spark, sf001)
    files = [f for f in os.listdir(local_path(folder)) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(local_path(folder), files[0])) as fh:
        first = fh.readline().strip().split(",")
    assert first[0].isdigit() and len(first[1]) == 19


def test_bad_lines_are_rejected_or_reported(spark):
    folder = local_path(new_run_folder(spark, "bad_csv"))
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        # Made-up lines for the test: two good ones, then a broken timestamp, missing and surplus fields.
        fh.write("48,2024-01-01 00:00:00,3\n,2024-01-01 00:00:00,1\n")
        fh.write("\n".join(BAD_LINES) + "\n")
    with pytest.raises(Exception):
        read_series_csv(spark, folder).collect()
    assert read_series_csv(spark, folder, on_bad_line="drop").count() == 2
    assert [r["line"] for r in bad_csv_lines(spark, folder).collect()] == BAD_LINES
