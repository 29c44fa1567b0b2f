"""Weights that let completed interviews stand for the ones that were refused or missed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.joins import small_side
from ..operators.tabulate import frequency
from ..sources import tables
from .tabulations import COMPLETED_OUTCOMES, responders

#: Outcome codes of an interview that should have taken place and did not, or not enough of it.
MISSED_OUTCOMES = ("002", "004", "202", "213", "214", "216", "217", "218", "219")
OUTCOME = "final_survey_outcome_code"
CELL = ("time_of_interview", "geo_div", "type_of_housing_unit")
ROUNDS = 30


def rake(cells: pd.DataFrame) -> pd.DataFrame:
    """Weights of one period's cells, fitted in turn to the totals of both margins.

    ``completed`` and ``eligible`` count a cell's completed lines, and those together with the
    missed ones. Labels without completed lines have nothing to weigh and are passed over.
    """
    completed = cells["completed"].to_numpy(np.float64)
    margins = []
    for label in CELL[1:]:
        number, _ = pd.factorize(cells[label])
        margins.append((number, np.bincount(number, cells["eligible"])))
    weight = np.ones(len(cells))
    for _ in range(ROUNDS):
        for number, total in margins:
            sums = np.bincount(number, weight * completed)
            weight *= np.divide(total, sums, out=np.ones_like(sums), where=sums > 0)[number]
    return cells[[*CELL]].assign(weight=weight)[completed > 0]


def weighted_lines(lines: DataFrame) -> DataFrame:
    """Distinct completed lines with their weight.

    Lines that agree in period, division and housing unit have equal weights, so only the
    counts of such cells are weighed: one period has at most as many as the codebooks allow.
    """
    counts = frequency(responders(lines, (*CELL, OUTCOME)), (*CELL, OUTCOME))
    completed = F.when(F.col(OUTCOME).isin(*COMPLETED_OUTCOMES), F.col("responder_count")).otherwise(0)
    cells = (
        counts.where(F.col(OUTCOME).isin(*COMPLETED_OUTCOMES, *MISSED_OUTCOMES))
        .groupBy(*CELL)
        .agg(F.sum(completed).alias("completed"), F.sum("responder_count").alias("eligible"))
    )
    schema = ", ".join([*(f"{c} string" for c in CELL), "weight double"])
    weights = small_side(cells.groupBy(CELL[0]).applyInPandas(rake, schema))
    raw = one_row_per_key(valid_lines(lines.select("line_id", "line")))
    rows = decode_lines(raw, names=(*CELL, OUTCOME)).where(F.col(OUTCOME).isin(*COMPLETED_OUTCOMES))
    return rows.join(weights, list(CELL)).select("line_id", *CELL, "weight")


def nonresponse_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weight for each completed interview, so that within its period they add up to all
    completed and missed ones, by division and by type of housing unit."""
    return weighted_lines(tables.survey_lines(spark, tables_dir))
