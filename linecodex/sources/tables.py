"""Readers for the landed survey tables (Parquet), one function per table.

Each reader returns the table as landed. Column pruning and filters of the jobs built on
top reach the Parquet scan, so a job that needs only ``line_id`` and ``line`` reads only
those two columns.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SURVEY_LINES = "survey_lines"
SURVEY_FILES = "survey_files"
RAW_FILES = "raw_files"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def survey_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed line: line_id, file_id, line_no, line, arrived_at."""
    return read_table(spark, tables_dir, SURVEY_LINES)


def survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest: file_id, file_name, survey_year, survey_month, delivered_at."""
    return read_table(spark, tables_dir, SURVEY_FILES)


def raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole supplementary files as bytes: raw_file_id, file_name, received_at, body."""
    return read_table(spark, tables_dir, RAW_FILES)
