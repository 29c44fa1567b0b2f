"""Standard answers that stay right when a delivery is replaced by a corrected one.

Every delivery is counted once. Its counts are kept in a ledger, one folder per delivery, as
changes to the running totals: what it adds, and with a minus sign what it takes back of the
delivery that it replaces. The report adds up the changes and never reads other deliveries'
lines again.

Deliveries may come in any order. One that comes after its replacement is taken back at once;
one that is worked in again writes its own folder anew, with the same changes. New deliveries are
worked in one at a time; a backlog of many takes a single job that gives each its own folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import decode_lines, valid_lines
from ..operators.tabulate import RESPONDER_COUNT, frequency
from ..sources import sinks
from ..sources.tables import read_written
from .tabulations import REPORT_LABELS, survey_report_from_cells

#: ``file_id`` is the delivery that a change is about, ``delivery`` the one that brought it.
_CHANGE = f"file_id string, {', '.join(f'{c} string' for c in REPORT_LABELS)}, {RESPONDER_COUNT} long"


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    schema = spark.createDataFrame([], f"{_CHANGE}, delivery string").schema
    return read_written(spark, ledger_dir, schema)


def work_in_backlog(ledger_dir: str, lines: DataFrame, deliveries: DataFrame) -> None:
    """Work in many deliveries, which leaves the ledger as if they had come one at a time.

    ``lines`` has (delivery, line_id, line), ``deliveries`` one row each: delivery, the one that
    it ``replaces`` (or NULL) and its ``place`` in the order of arrival, from 1.
    """
    members = decode_lines(valid_lines(lines), keys=("line_id", "delivery"), names=REPORT_LABELS)
    own = frequency(members, ["delivery", *REPORT_LABELS]).persist(StorageLevel.MEMORY_AND_DISK)
    own_changes = own.select("delivery", F.col("delivery").alias("file_id"), *REPORT_LABELS, RESPONDER_COUNT)
    replacing = deliveries.where("replaces IS NOT NULL").select(F.col("replaces").alias("file_id"), "delivery", "place")
    about = deliveries.select(F.col("delivery").alias("file_id")).union(replacing.select("file_id")).distinct()
    others = _ledger(lines.sparkSession, ledger_dir).join(deliveries, "delivery", "left_anti")
    others = others.join(about, "file_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    # A replaced delivery is named by its replacement, with a count of 0 at least.
    least = others.groupBy("file_id").agg(F.min(RESPONDER_COUNT).alias("least"))
    first = replacing.groupBy("file_id").agg(F.min(F.struct("place", "delivery")).alias("by"))
    files = about.join(deliveries.select(F.col("delivery").alias("file_id"), "place"), "file_id", "left")
    files = files.join(first, "file_id", "left").join(least, "file_id", "left").where("least IS NULL OR least >= 0")
    came = F.when(F.col("least") > 0, 0).otherwise(F.col("place"))
    replaced = F.when(F.col("least") == 0, 0).otherwise(F.col("by.place"))
    # Whichever of the two comes later takes the replaced delivery's counts back.
    takes_back = F.when(replaced < came, F.col("file_id")).when(replaced > came, F.col("by.delivery"))
    takers = files.select("file_id", takes_back.alias("delivery")).where("delivery IS NOT NULL")
    counts = own_changes.drop("delivery").unionByName(others.where(F.col(RESPONDER_COUNT) > 0).drop("delivery"))
    taken_back = counts.join(takers, "file_id").withColumn(RESPONDER_COUNT, -F.col(RESPONDER_COUNT))
    nothing = [F.lit(None).cast("string").alias(c) for c in REPORT_LABELS]
    # Every delivery has this row, so one that is now empty also replaces what it brought before.
    named = deliveries.select("delivery", F.col("replaces").alias("file_id"), *nothing, F.lit(0).cast("long").alias(RESPONDER_COUNT))
    sinks.write_partitions(own_changes.unionByName(taken_back).unionByName(named), ledger_dir, ("delivery",))
    own.unpersist()
    others.unpersist()


def work_in(ledger_dir: str, delivery: str, lines: DataFrame, *, replaces: str | None = None) -> None:
    """Add one delivery's ``lines`` (line_id, line) to the ledger, in place of ``replaces`` if given."""
    name = F.lit(delivery).alias("delivery")
    one = lines.sparkSession.range(1).select(name, F.lit(replaces).cast("string").alias("replaces"), F.lit(1).alias("place"))
    work_in_backlog(ledger_dir, lines.select(name, "line_id", "line"), one)


def current_report(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The four standard answers over all deliveries worked in so far and not replaced."""
    totals = _ledger(spark, ledger_dir).groupBy(*REPORT_LABELS).agg(F.sum(RESPONDER_COUNT).alias(RESPONDER_COUNT))
    return survey_report_from_cells(totals.where(F.col(RESPONDER_COUNT) > 0))
