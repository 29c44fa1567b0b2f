"""What the text operators agree on: how a text is cut into words.

A word is a run of characters other than ASCII white space (U+0020 and U+0009 to U+000D).
A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch", pd.DataFrame, pa.RecordBatch)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of each text as a long; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes with A-Z lower-cased (other letters stay)."""
    # bytes.lower and bytes.split know ASCII only, which is the definition above.
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def in_parts(batches: Iterator[Batch], rows: int = 512) -> Iterator[Batch]:
    """The rows of ``batches``, a few at a time, which bounds what a task holds besides them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start : start + rows]
