"""Streams over a landing folder: files arriving in batches, replays in later batches,
stops, restarts and a batch that is re-run after a crash."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lines import with_fields
from sql_compare import normalized
from linecodex.plans import records, tabulations
from linecodex.streaming import jobs
from linecodex.streaming import survey_stream as ss


@pytest.fixture(scope="module")
def landing(tiny, tmp_path_factory):
    """The smallest survey_lines table cut into six files by arrival time, plus a seventh
    file that replays rows of the first one."""
    table = pq.read_table(f"{tiny}/survey_lines.parquet").sort_by([("arrived_at", "ascending"), ("line_id", "ascending")])
    folder = tmp_path_factory.mktemp("landing")
    staged = tmp_path_factory.mktemp("staged")
    step = -(-table.num_rows // 6)
    names = []
    for i in range(6):
        name = f"lines-{i}.parquet"
        pq.write_table(table.slice(i * step, step), staged / name)
        names.append(name)
    pq.write_table(table.slice(0, 50), staged / "lines-6.parquet")
    names.append("lines-6.parquet")
    return folder, staged, names, table.schema


def _land(folder, staged, name):
    os.link(staged / name, folder / name)


def _run(spark, folder, out, schema):
    from pyspark.sql.types import StructType

    spark_schema = spark.read.parquet(str(folder)).schema if list(folder.iterdir()) else StructType()
    lines = ss.landed_lines(spark, str(folder), spark_schema, name_glob="lines-*.parquet", max_files_per_trigger=1)
    query = ss.start_decode(lines, out, available_now=True)
    query.awaitTermination()
    assert query.exception() is None


def test_stream_survives_stops_restarts_and_rerun_batches(spark, tiny, landing, scratch):
    folder, staged, names, schema = landing
    out = os.path.join(scratch, "stream")
    for name in names[:3]:
        _land(folder, staged, name)
    _run(spark, folder, out, schema)

    for name in names[3:]:
        _land(folder, staged, name)
    _run(spark, folder, out, schema)

    # Crash after the last batch's output was written but before it was committed:
    # the restart re-runs that batch, which must replace, not repeat, its output.
    commits = sorted(glob.glob(os.path.join(out, "_checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    _run(spark, folder, out, schema)

    got = ss.read_stream_table(spark, ss.stream_output(out).decoded, ss.DECODED_SCHEMA)
    expected = records.decoded_records(spark.read.parquet(f"{tiny}/survey_lines.parquet"))
    assert got.count() == got.select("line_id").distinct().count()
    assert normalized(got.collect()) == normalized(expected.collect())

    quarantine = ss.read_stream_table(spark, ss.stream_output(out).quarantine, ss.QUARANTINE_SCHEMA)
    expected_bad = records.quarantined_lines(spark.read.parquet(f"{tiny}/survey_lines.parquet"))
    assert normalized(quarantine.collect()) == normalized(expected_bad.collect())


def test_running_counts_match_batch_counts(spark, tiny, landing, scratch):
    folder, staged, names, schema = landing
    for name in names:
        if not (folder / name).exists():
            _land(folder, staged, name)
    spark_schema = spark.read.parquet(str(folder)).schema
    lines = ss.landed_lines(spark, str(folder), spark_schema, name_glob="lines-*.parquet", max_files_per_trigger=2)
    out = os.path.join(scratch, "income")
    q = ss.start_count_by_income(lines, out, available_now=True)
    q.awaitTermination()
    got = ss.read_counts(spark, out)
    expected = tabulations.count_by_income(spark, tiny)
    assert normalized(got.collect()) == normalized(expected.collect())

    out2 = os.path.join(scratch, "phones")
    q = ss.start_phone_counts(lines, out2, available_now=True)
    q.awaitTermination()
    row = ss.read_counts(spark, out2).first()
    assert row["elsewhere_accepted"] == tabulations.phone_elsewhere_accepted(spark, tiny).first()[0]
    assert row["declined"] == tabulations.phone_access_declined(spark, tiny).first()[0]

    out3 = os.path.join(scratch, "rate")
    q = ss.start_landing_rate(lines, out3, available_now=True)
    q.awaitTermination()
    rate = ss.read_counts(spark, out3)
    total = spark.read.parquet(f"{tiny}/survey_lines.parquet").where(F.col("arrived_at").isNotNull())
    assert rate.agg(F.sum("lines")).first()[0] == total.select("line_id").distinct().count()


def test_streams_read_a_table_of_several_part_files(spark, tiny, scratch):
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet")
    lines.repartition(5).write.parquet(os.path.join(scratch, "survey_lines.parquet"))
    decoded = jobs.stream_decode_survey_lines(spark, scratch, max_files_per_trigger=2)
    assert normalized(decoded.collect()) == normalized(records.decoded_records(lines).collect())
    income = jobs.stream_count_by_income(spark, scratch, max_files_per_trigger=2)
    assert normalized(income.collect()) == normalized(tabulations.count_by_income(spark, tiny).collect())
    phones = jobs.stream_phone_counts(spark, scratch).first()
    assert phones["declined"] == tabulations.phone_access_declined(spark, tiny).first()[0]
    landed = lines.where("arrived_at IS NOT NULL").select("line_id").distinct().count()
    assert jobs.stream_landing_rate(spark, scratch).agg(F.sum("lines")).first()[0] == landed


def test_households_are_announced_again_after_late_lines(spark, scratch):
    """Households made up for the test; their lines land in two micro-batches."""
    hour = lambda h: dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    line = lambda household: with_fields((1, household), (71, "00001"))
    first = [(1, line("1"), hour(0)), (2, line("1"), hour(50)), (1, line("1"), hour(0)), (3, line("2"), hour(5)), (4, line("2"), None)]
    late = [(5, line("1"), hour(24)), (6, line("1"), hour(30)), (3, line("2"), hour(5)), (7, line("3"), hour(9))]
    out, folder = os.path.join(scratch, "out"), os.path.join(scratch, "landing")
    expected = [{"1": [(1, 24, 1), (2, 74, 2)], "2": [(1, 29, 1)]}, {"1": [(1, 74, 4)], "2": [(1, 29, 1)], "3": [(1, 33, 1)]}]
    for rows, known in zip((first, late), expected):
        spark.createDataFrame(rows, "line_id long, line string, arrived_at timestamp").coalesce(1).write.mode("append").parquet(folder)
        lines = ss.landed_lines(spark, folder, spark.read.parquet(folder).schema)
        query = ss.start_announce_households(lines, out, available_now=True)
        query.awaitTermination()
        # Kept by Spark's own aggregation: calling Python for every household takes too long.
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
        got = {}
        for r in ss.read_announcements(spark, out).orderBy("announcement").collect():
            after = r["announced_at"].astimezone(dt.timezone.utc) - hour(0)
            got.setdefault(r["full_household_identifier"][0], []).append((r["announcement"], after / dt.timedelta(hours=1), r["responders"]))
        assert got == known


def test_streams_keep_their_state_on_disk(spark, tiny, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    own, in_memory = spark.conf.get(key), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(key, in_memory)
    try:
        jobs.stream_landing_rate(spark, tiny, scratch)
        assert spark.conf.get(key) == in_memory
    finally:
        spark.conf.set(key, own)
    state = glob.glob(os.path.join(scratch, "_checkpoint", "state", "**", "*"), recursive=True)
    assert any(f.endswith(".zip") for f in state) and not any(f.endswith(".delta") for f in state)
