"""Streaming jobs over the landed survey-line table, run until the data at hand is consumed.

Each job reads the ``survey_lines`` Parquet data as a file stream, processes everything
available (``availableNow``), stops, and returns its sink read back. Run against a landing
folder that keeps receiving files, the same starters run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..sources.tables import SURVEY_LINES, table_path
from . import survey_stream as ss


def _source(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The table as a stream, be it one file or a folder of part files.

    ``max_files_per_trigger`` cuts a backlog into micro-batches of so many files.
    """
    path = table_path(tables_dir, SURVEY_LINES)
    # A file stream takes a single file only by way of a pattern, which a folder also fits.
    pattern = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    return ss.landed_lines(spark, pattern, schema, max_files_per_trigger=max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_decode_survey_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decode landed lines as a stream into decoded records and a quarantine; return the records."""
    out = out_dir or new_output_dir(spark, "stream_decoded")
    _run(ss.start_decode(_source(spark, tables_dir, max_files_per_trigger), out, available_now=True))
    return ss.read_stream_table(spark, ss.stream_output(out).decoded, ss.DECODED_SCHEMA)


def stream_count_by_income(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Responders per income band, maintained by a stream."""
    out = out_dir or new_output_dir(spark, "stream_income")
    _run(ss.start_count_by_income(_source(spark, tables_dir, max_files_per_trigger), out, available_now=True))
    return ss.read_counts(spark, out)


def stream_phone_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The two telephone-access counts, maintained by a stream."""
    out = out_dir or new_output_dir(spark, "stream_phone")
    _run(ss.start_phone_counts(_source(spark, tables_dir, max_files_per_trigger), out, available_now=True))
    return ss.read_counts(spark, out)


def stream_landing_rate(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct lines landed per UTC hour, maintained by a stream."""
    out = out_dir or new_output_dir(spark, "stream_landing")
    _run(ss.start_landing_rate(_source(spark, tables_dir, max_files_per_trigger), out, available_now=True))
    return ss.read_counts(spark, out)


def stream_announce_households(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Households announced once their lines stop arriving, and again when late lines follow."""
    out = out_dir or new_output_dir(spark, "stream_households")
    _run(ss.start_announce_households(_source(spark, tables_dir, max_files_per_trigger), out, available_now=True))
    return ss.read_announcements(spark, out)
