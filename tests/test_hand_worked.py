"""Reports compared with tables worked out by hand from what each report promises."""

import datetime as dt
import os

import pytest
from lines import base_line, with_fields

from linecodex.plans import quality, tabulations

HOUR = dt.timedelta(hours=1)
DELIVERED = dt.datetime(2018, 1, 10, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up deliveries: two files with lines, one without."""
    folder = str(tmp_path_factory.mktemp("landed"))
    other_period = with_fields((16, "11"), (24, "213"))
    rows = [
        (1, 1, 1, base_line(), DELIVERED + 24 * HOUR),  # exactly a day: not late
        (2, 1, 2, other_period, DELIVERED + 25 * HOUR),
        (2, 1, 2, other_period, DELIVERED + 25 * HOUR),  # a replay
        (3, 1, 3, "", None),
        (4, 2, 1, with_fields((24, "203")), DELIVERED),
        (5, None, 1, with_fields((24, "002")), DELIVERED),
    ]
    schema = "line_id long, file_id long, line_no long, line string, arrived_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "survey_lines.parquet"))
    files = [(i, f"f{i}", 2017, 12, DELIVERED) for i in (1, 2, 3)]
    schema = "file_id long, file_name string, survey_year int, survey_month int, delivered_at timestamp"
    spark.createDataFrame(files, schema).write.parquet(os.path.join(folder, "survey_files.parquet"))
    return folder


def test_response_by_period(spark, landed):
    got = {tuple(r) for r in tabulations.response_by_period(spark, landed).collect()}
    assert got == {("2017/12", 3, 2, 2 / 3), ("2017/11", 1, 0, 0.0)}


def test_period_mismatch_lines(spark, landed):
    got = quality.period_mismatch_lines(spark, landed).collect()
    assert [(r["line_id"], r["time_of_interview"]) for r in got] == [(2, "2017/11")]


def test_lines_per_file_and_late_arrivals(spark, landed):
    lines = {r["file_id"]: r.asDict() for r in quality.lines_per_file(spark, landed).collect()}
    assert sorted(lines) == [1, 2, 3]
    late = {r["file_id"]: r.asDict() for r in quality.late_arrivals_by_file(spark, landed).collect()}
    assert 1 in [v for k, v in late[1].items() if k != "file_id"]
