"""Decode and count survey lines continuously as they land (Structured Streaming).

Landing is at-least-once and a replayed row may arrive in any later micro-batch, so every
stream first drops line_ids it has already seen, with Spark's stateful deduplication. The
state holds one entry per distinct line_id and has no watermark, because a row may land
arbitrarily late and must still count. It grows with all lines ever landed, so streams keep it
in RocksDB, on local disk and in the checkpoint, with a fixed share of memory.

Exactly-once output:

* decoded records and the quarantine are appended per micro-batch through
  ``foreachBatch`` into a ``batch_id`` partition written with dynamic partition
  overwrite. A batch that is re-run after a failure (same id, same input, same state)
  replaces its own partition instead of adding a second copy;
* running counts are small (bounded by the codebooks), so each batch writes the whole count
  table under its own batch id. Readers take the newest one, and a complete copy always exists.

A restart from the checkpoint resumes at the first batch not committed, with the
deduplication state of the last committed batch.

Streaming deduplication sends every row of a micro-batch to the task owning its line_id,
without combining copies first, so copies of one heavily replayed line meet in one task.
Their cost is bounded by the batch: cap it with ``max_files_per_trigger`` on the source.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from .. import household_survey as hs
from ..operators.decode import decode_lines, invalid_lines, valid_lines
from ..plans.tabulations import phone_access_declined_condition, phone_elsewhere_accepted_condition
from ..sources import sinks
from ..sources.tables import read_written

BATCH_ID = "batch_id"

DECODED_SCHEMA = StructType(
    [StructField("line_id", LongType())] + [StructField(c, StringType()) for c in hs.DECODED_COLUMNS]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)


def landed_lines(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of landed survey lines from Parquet files arriving in ``folder``.

    ``name_glob`` restricts the stream to file names matching it (e.g. ``lines-*.parquet``).
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


_STATE = "spark.sql.streaming.stateStore"
#: Where streams keep their state. A checkpoint begun with other settings keeps its own.
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what starts inside; the session has its own again afterwards."""
    own = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in own.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(frame: DataFrame, name: str, checkpoint: str, handler, *, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = frame.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _settings(frame.sparkSession, STATE_ON_DISK):
        return writer.foreachBatch(handler).start()


@dataclass(frozen=True)
class StreamOutput:
    decoded: str
    quarantine: str
    checkpoint: str


def stream_output(out_dir: str) -> StreamOutput:
    return StreamOutput(
        os.path.join(out_dir, "decoded"), os.path.join(out_dir, "quarantine"), os.path.join(out_dir, "_checkpoint")
    )


def start_decode(lines: DataFrame, out_dir: str, *, available_now: bool = False) -> StreamingQuery:
    """Decode a stream of landed lines into an appended table plus a quarantine under ``out_dir``."""
    out = stream_output(out_dir)
    first_seen = lines.select("line_id", "file_id", "line_no", "line").dropDuplicates(["line_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tag = F.lit(batch_id).cast("bigint").alias(BATCH_ID)
        good = decode_lines(valid_lines(batch)).select("*", tag)
        bad = invalid_lines(batch).select(*QUARANTINE_SCHEMA.fieldNames(), tag)
        sinks.write_partitions(good, out.decoded, (BATCH_ID,))
        sinks.write_partitions(bad, out.quarantine, (BATCH_ID,))
        batch.unpersist()

    return _start(first_seen, "decode_survey_lines", out.checkpoint, write_batch, available_now=available_now)


def read_stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written so far by a stream sink (empty before the first non-empty batch)."""
    return read_written(spark, path, schema)


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete copy of a stream's running counts."""
    copies = spark.read.parquet(os.path.join(out_dir, "counts"))
    newest = copies.agg(F.max(BATCH_ID)).first()[0]
    return copies.where(F.col(BATCH_ID) == F.lit(newest)).drop(BATCH_ID)


def _start_counts(counts: DataFrame, name: str, out_dir: str, *, available_now: bool) -> StreamingQuery:
    table = os.path.join(out_dir, "counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only the finished counts go to one task; coalescing would keep all state in that task.
        sinks.write_parquet(batch.repartition(1), os.path.join(table, f"{BATCH_ID}={batch_id}"))

    return _start(
        counts, name, os.path.join(out_dir, "_checkpoint"), write_batch, available_now=available_now,
        output_mode="complete",
    )


def start_count_by_income(lines: DataFrame, out_dir: str, *, available_now: bool = False) -> StreamingQuery:
    """Keep responders per family income band (distinct valid line_ids) up to date."""
    labelled = decode_lines(valid_lines(lines.select("line_id", "line")), names=("family_income_range",))
    counts = labelled.dropDuplicates(["line_id"]).groupBy("family_income_range").agg(
        F.count(F.lit(1)).alias("responders_count")
    )
    return _start_counts(counts, "count_by_income", out_dir, available_now=available_now)


def start_phone_counts(lines: DataFrame, out_dir: str, *, available_now: bool = False) -> StreamingQuery:
    """Keep the two telephone-access counts (distinct valid line_ids) up to date."""
    names = ("has_telephone", "has_telephone_reachable", "is_telephone_acceptable")
    labelled = decode_lines(valid_lines(lines.select("line_id", "line")), names=names)
    counts = labelled.dropDuplicates(["line_id"]).agg(
        F.count(F.when(phone_elsewhere_accepted_condition(), 1)).alias("elsewhere_accepted"),
        F.count(F.when(phone_access_declined_condition(), 1)).alias("declined"),
    )
    return _start_counts(counts, "phone_counts", out_dir, available_now=available_now)


def hour_start(ts: str) -> F.Column:
    """``ts`` truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def start_landing_rate(lines: DataFrame, out_dir: str, *, available_now: bool = False) -> StreamingQuery:
    """Keep distinct line_ids landed per UTC hour up to date; late rows still count."""
    landed = lines.where(F.col("arrived_at").isNotNull()).select("line_id", "arrived_at")
    counts = landed.dropDuplicates(["line_id"]).groupBy(hour_start("arrived_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _start_counts(counts, "landing_rate", out_dir, available_now=available_now)


HOUSEHOLD = ("time_of_interview", "full_household_identifier")
ANNOUNCEMENT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in HOUSEHOLD]
    + [StructField("announcement", LongType()), StructField("announced_at", TimestampType()), StructField("responders", LongType())]
)
#: A household is complete for now when no line of it has landed for so many microseconds: a day.
QUIET = 24 * 3600 * 1_000_000


def announcements(households: DataFrame) -> DataFrame:
    """When the lines of each household had been quiet for long enough, and how many had arrived
    by then. ``seen`` holds its lines as (line_id, micros); of a line that came at several times
    the last one counts."""
    size = F.size("seen")
    last = lambda x, i: (i == size - 1) | ~x["line_id"].eqNullSafe(F.get("seen", i + 1)["line_id"])
    times = F.sort_array(F.transform(F.filter("seen", last), lambda x: x["micros"]))
    arrived = households.withColumn("seen", F.sort_array("seen")).select(*HOUSEHOLD, times.alias("micros"))
    quiet = lambda n: (n == F.size("micros")) | (F.get("micros", n) - F.get("micros", n - 1) > QUIET)
    ends = F.filter(F.sequence(F.lit(1), F.size("micros")), quiet)
    return arrived.select(*HOUSEHOLD, "micros", F.posexplode(ends).alias("place", "n")).select(
        *HOUSEHOLD,
        (F.col("place") + 1).cast("long").alias("announcement"),
        F.timestamp_micros(F.get("micros", F.col("n") - 1) + QUIET).alias("announced_at"),
        F.col("n").cast("long").alias("responders"),
    )


def start_announce_households(lines: DataFrame, out_dir: str, *, available_now: bool = False) -> StreamingQuery:
    """Keep the announcements of all households up to date.

    State holds the line ids and arrival times of each household. Every micro-batch writes all
    announcements of the households it touched, as a late line can change earlier ones; those of
    the newest batch count. Lines without household id or arrival time are left out; no line is
    too late.
    """
    micros = F.unix_micros("arrived_at").alias("micros")
    landed = valid_lines(lines.where(F.col("arrived_at").isNotNull()).select("line_id", "line", "arrived_at"))
    members = decode_lines(landed.select("line_id", "line", micros), keys=("line_id", "micros"), names=HOUSEHOLD)
    members = members.where(F.col(HOUSEHOLD[1]) != hs.BLANK_HOUSEHOLD_ID)
    found = announcements(members.groupBy(*HOUSEHOLD).agg(F.collect_set(F.struct("line_id", "micros")).alias("seen")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        sinks.write_partitions(tagged, os.path.join(out_dir, "announcements"), (BATCH_ID,))

    checkpoint = os.path.join(out_dir, "_checkpoint")
    return _start(found, "announce_households", checkpoint, write_batch, available_now=available_now, output_mode="update")


def read_announcements(spark: SparkSession, out_dir: str) -> DataFrame:
    """The announcements that hold now: for every household those of its newest batch.

    One whose ``announced_at`` lies ahead is due then, unless more lines land before.
    """
    written = read_written(spark, os.path.join(out_dir, "announcements"), StructType([*ANNOUNCEMENT_SCHEMA, StructField(BATCH_ID, LongType())]))
    newest = F.max(BATCH_ID).over(Window.partitionBy(*HOUSEHOLD))
    return written.withColumn("newest", newest).where(F.col("newest") == F.col(BATCH_ID)).drop("newest", BATCH_ID)
