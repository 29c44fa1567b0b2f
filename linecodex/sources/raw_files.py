"""Turn whole delivered files (bytes) into one row per text line.

Bodies are decoded as UTF-8 with every invalid byte replaced by U+FFFD, so a stray byte
still takes exactly one character position and later fixed-width offsets stay right. LF,
CRLF and CR all end a line; a terminator at the very end adds no line; a byte-order mark at
the start is dropped. All of it is native expressions: the split runs in the task that
reads the file's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
BYTE_ORDER_MARK = "\ufeff"

#: Well-formed UTF-8 sequences, with every byte written as the character of the same number.
_WELL_FORMED = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
_REPLACEMENT_BYTES = "\xef\xbf\xbd"


def utf8_text(data: Column) -> Column:
    """Text of binary data; each byte that is not part of valid UTF-8 becomes one U+FFFD."""
    text = data.cast("string")
    stray = F.lit(rf"\G((?:{_WELL_FORMED})*+)[\x80-\xFF]")
    repaired = F.regexp_replace(F.decode(data, "ISO-8859-1"), stray, F.lit(f"$1{_REPLACEMENT_BYTES}"))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(repaired, "ISO-8859-1").cast("string"))


def body_text(body: Column) -> Column:
    """UTF-8 text of a binary body, invalid bytes as U+FFFD, leading byte-order mark removed."""
    text = utf8_text(body)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``; no terminator kept, none added at the end."""
    parts = F.split(text, LINE_BREAK)
    ends_with_break = text.rlike(r"[\r\n]\z")
    count = F.size(parts) - F.when(ends_with_break, 1).otherwise(0)
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.slice(parts, 1, count))


def file_lines(files: DataFrame, *, id_col: str = "raw_file_id", body: str = "body") -> DataFrame:
    """One row per line of every file: ``id_col``, ``line_no`` (1-based) and ``line``."""
    lines = files.select(id_col, F.posexplode(split_lines(body_text(F.col(body)))).alias("pos", "line"))
    return lines.select(id_col, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
