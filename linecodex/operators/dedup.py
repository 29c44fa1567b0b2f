"""Remove landing replays.

Landing is at-least-once: a replayed row repeats its original in every column, so "one row
per line_id" is the same as ``distinct()`` over any projection that includes ``line_id``.
That is planned as a hash aggregate with a map-side partial step, so the copies of one
line_id collapse inside each task before anything is shuffled; even a line_id replayed
into a third of all rows sends one row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """Drop replayed copies. ``rows`` must hold only columns that copies agree on."""
    return rows.distinct()
