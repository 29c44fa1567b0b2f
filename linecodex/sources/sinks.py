"""Writers for decoded tables, quarantines, extracts and month-partitioned loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, one file per task.

    No shuffle is added: the jobs that write large tables have just shuffled by line_id,
    which spreads rows evenly, and adaptive execution has merged small partitions.
    """
    df.write.mode("overwrite").parquet(path)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with one CSV file, header line first.

    Meant for bounded extracts (a few hundred rows): they are written by one task so the
    folder holds exactly one header. Values are written whole: surrounding whitespace is
    kept, and a value holding a line break (a record ending in CR) is quoted.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every other partition untouched, so reloading one
    month does not disturb the rest. The rebalance hint on the partition columns lets
    adaptive execution split a month that holds much of the data over several tasks
    instead of one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
