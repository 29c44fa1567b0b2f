"""Read fixed-width record files straight from storage, one row per line.

Spark's text source splits large files across tasks and ends lines at LF, CRLF or CR.
Invalid UTF-8 bytes become U+FFFD, one per byte, so fixed-width offsets stay right. The source
drops a byte-order mark at the start of a file; anywhere else it is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .raw_files import utf8_text


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path``: column ``line``; empty lines kept as ''."""
    return spark.read.text(path).select(utf8_text(F.col("value").cast("binary")).alias("line"))
