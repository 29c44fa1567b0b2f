"""The CSV extract and the month-partitioned load."""

import csv
import glob
import os

from pyspark.sql import functions as F

from linecodex import household_survey as hs
from linecodex.plans import records
from linecodex.plans.records import export_sample, read_csv_extract


def test_extract_twice_into_one_folder(spark, tiny, scratch):
    path = os.path.join(scratch, "mapped_data")
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet")
    export_sample(lines, path)
    export_sample(lines, path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == list(hs.DECODED_COLUMNS)
    assert len(rows) == 101

    back = read_csv_extract(spark, path)
    decoded = records.decoded_records(lines).drop("line_id")
    assert back.count() == 100
    assert back.exceptAll(decoded).count() == 0
    assert back.distinct().count() == 100
    assert back.where(F.col("full_household_identifier").startswith("0")).count() > 0
    assert back.where(F.col("family_income_range").contains(",")).count() > 0


def test_extract_with_few_valid_lines(spark, scratch):
    from lines import base_line

    path = os.path.join(scratch, "few")
    rows = [(1, base_line()), (1, base_line()), (2, base_line()), (3, "")]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    export_sample(lines, path, n=100)
    assert read_csv_extract(spark, path).count() == 2


def test_extract_when_one_line_is_replayed_into_most_rows(spark, scratch):
    from lines import base_line, with_fields

    hot = [(0, base_line())] * 3000
    rest = [(i, with_fields((39, f"{i % 16 + 1:2d}"), (1, f"{i:15d}"))) for i in range(1, 200)]
    lines = spark.createDataFrame(hot + rest, "line_id long, line string").repartition(4)
    path = os.path.join(scratch, "hot")
    export_sample(lines, path, n=100)
    back = read_csv_extract(spark, path)
    assert back.count() == 100 and back.distinct().count() == 100


def test_monthly_reload_replaces_only_loaded_months(spark, tiny, scratch):
    out_dir = os.path.join(scratch, "monthly")
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet")
    files = spark.read.parquet(f"{tiny}/survey_files.parquet")
    out = records.load_months(lines, files, out_dir)
    full = spark.read.parquet(out.decoded)
    before = {(r[0], r[1]): r[2] for r in full.groupBy("survey_year", "survey_month").count().collect()}

    one = files.orderBy("file_id").first()
    month_files = files.where((F.col("survey_year") == one["survey_year"]) & (F.col("survey_month") == one["survey_month"]))
    month_ids = [r[0] for r in month_files.select("file_id").collect()]
    subset = lines.where(F.col("file_id").isin(month_ids) & (F.col("line_no") % 2 == 0))
    records.load_months(subset, files, out_dir)

    after = {(r[0], r[1]): r[2] for r in spark.read.parquet(out.decoded).groupBy("survey_year", "survey_month").count().collect()}
    key = (one["survey_year"], one["survey_month"])
    expected_month = records.monthly_records(subset, files).count()
    assert after[key] == expected_month < before[key]
    assert {k: v for k, v in after.items() if k != key} == {k: v for k, v in before.items() if k != key}


def _load(spark, rows, out_dir):
    # Made-up deliveries: file 1 of January 2017, file 2 of February.
    files = spark.createDataFrame([(1, 2017, 1), (2, 2017, 2)], "file_id long, survey_year int, survey_month int")
    schema = "line_id long, file_id long, line_no long, line string"
    lines = spark.createDataFrame([(i, f, i, line) for i, f, line in rows], schema)
    out = records.load_months(lines, files, out_dir)
    read = lambda path: {(r["line_id"], r["survey_month"]) for r in spark.read.parquet(path).collect()}
    return read(out.decoded), read(out.quarantine)


def test_reload_leaves_no_stale_rows_and_loses_no_undated_line(spark, scratch):
    from lines import base_line, with_fields

    good, bad = base_line(), with_fields((39, " X"))
    first = _load(spark, [(1, 1, good), (2, 1, bad), (3, 2, good), (4, None, good), (5, None, bad)], scratch)
    assert first == ({(1, 1), (3, 2), (4, None)}, {(2, 1), (5, None)})
    # January comes again without a bad line: its quarantine empties.
    assert _load(spark, [(1, 1, good), (2, 1, good)], scratch) == ({(1, 1), (2, 1), (3, 2), (4, None)}, {(5, None)})
    # February comes again with nothing but bad lines: its decoded rows go.
    assert _load(spark, [(3, 2, bad)], scratch) == ({(1, 1), (2, 1), (4, None)}, {(3, 2), (5, None)})
    # Another undated line joins the earlier ones; one of them turns up with its file.
    assert _load(spark, [(6, None, good), (4, 2, good)], scratch) == ({(1, 1), (2, 1), (4, 2), (6, None)}, {(5, None)})
