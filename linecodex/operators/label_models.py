"""Fit models over combinations of labels, with sums that Spark adds up.

A responder's answers are a few labels of small codebooks, so models count in cells: one
number per label, or per pair of labels. Every label of the chosen fields has a place in one
long vector. Tasks add up their own rows; only these sums, whose number the codebooks bound,
are merged and reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..household_survey import LAYOUT
from ..layout import INVALID_FORMAT, UNKNOWN, Rule


class LabelPlaces:
    """Numbers the labels of ``fields``, one field after the other."""

    def __init__(self, fields: Sequence[str]):
        self.fields = tuple(fields)
        self.labels: list[tuple[str, str]] = []
        for field in self.fields:
            spec = LAYOUT[field]
            more = [UNKNOWN] + [INVALID_FORMAT] * (spec.rule is Rule.FULL_WIDTH)
            self.labels += [(field, label) for label in dict.fromkeys([*spec.codebook.values(), *more])]
        self.size = len(self.labels)
        self._place = {f: {v: i for i, (g, v) in enumerate(self.labels) if g == f} for f in self.fields}

    def of_field(self, field: str) -> slice:
        places = self._place[field].values()
        return slice(min(places), max(places) + 1)

    def of_rows(self, rows: pd.DataFrame) -> np.ndarray:
        """The places of each row's labels, one column per field."""
        return np.column_stack([rows[f].map(self._place[f]).to_numpy(np.int64) for f in self.fields])


def summed(rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part``, a vector of ``size`` numbers, over all batches of ``rows``."""

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += part(batch)
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell, "value": total[cell]})

    cells = rows.mapInPandas(of_task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found, total = cells.toPandas(), np.zeros(size)
    total[found["cell"].to_numpy(np.int64)] = found["value"]
    return total
