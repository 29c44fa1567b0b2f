"""Jobs over whole delivered files held as bytes (``raw_files``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import household_survey as hs
from ..operators.decode import decode_lines, invalid_lines, valid_lines
from ..session import new_output_dir
from ..sources import sinks, tables
from ..sources.raw_files import file_lines
from .records import DecodeOutput

RAW_KEYS = ("raw_file_id", "line_no")


def scan_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per text line of every delivered file: raw_file_id, line_no, line."""
    return file_lines(tables.raw_files(spark, tables_dir))


def run_decode_files(files: DataFrame, out_dir: str) -> DecodeOutput:
    """Decode the lines of whole files; write decoded records and a quarantine under ``out_dir``.

    File ids are unique, so there is nothing to deduplicate and no shuffle at all: each
    file's row is split, decoded and written by the task that reads it.
    """
    lines = file_lines(files)
    out = DecodeOutput(os.path.join(out_dir, "decoded"), os.path.join(out_dir, "quarantine"))
    sinks.write_parquet(decode_lines(valid_lines(lines), keys=RAW_KEYS), out.decoded)
    sinks.write_parquet(invalid_lines(lines).select(*RAW_KEYS, "line", "reason"), out.quarantine)
    return out


def decode_raw_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every line of the delivered files and return the decoded records written."""
    out = run_decode_files(tables.raw_files(spark, tables_dir), out_dir or new_output_dir(spark, "raw_decoded"))
    return spark.read.parquet(out.decoded).select(*RAW_KEYS, *hs.DECODED_COLUMNS)
