"""Hold the labels of several fields as one small number.

Grouping households moves and keeps one row for almost every line. A number in place of
several long labels makes these rows a few times smaller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..household_survey import LAYOUT
from ..layout import INVALID_FORMAT, UNKNOWN


class PackedLabels:
    """Numbers the labels of each of ``fields`` in alphabetical order, from 0."""

    def __init__(self, fields: Sequence[str]) -> None:
        self.labels = {f: sorted({*LAYOUT[f].codebook.values(), UNKNOWN, INVALID_FORMAT}) for f in fields}

    def pack(self) -> Column:
        """One number for the labels in the columns named like the fields."""
        packed = F.lit(0).cast("long")
        for field, labels in self.labels.items():
            place = F.array_position(F.array(*map(F.lit, labels)), F.col(field)) - 1
            packed = packed * len(labels) + place
        return packed

    def place(self, packed: Column, field: str) -> Column:
        """The number of one field's label."""
        later = 1
        for other in reversed(self.labels):
            if other == field:
                break
            later *= len(self.labels[other])
        return (F.floor(packed / later) % len(self.labels[field])).cast("int")

    def label(self, place: Column, field: str) -> Column:
        return F.get(F.array(*map(F.lit, self.labels[field])), place)
