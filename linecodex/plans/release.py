"""Extracts that leave the organisation: responders whose answers single nobody out."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..household_survey import FAMILY_INCOME_LABELS, GEO_DIVISION_LABELS, RACE_LABELS
from ..layout import UNKNOWN
from ..operators.decode import decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.joins import small_side
from ..operators.tabulate import RESPONDER_COUNT, frequency, marginal
from ..session import materialize, new_output_dir
from ..sources import sinks, tables
from .tabulations import (
    PHONE_LABELS,
    phone_access_declined_condition,
    phone_elsewhere_accepted_condition,
    report_cells,
    responders,
)

#: Answers that could identify someone together; later ones are masked first.
IDENTIFYING = ("time_of_interview", "geo_div", "family_income_range", "race")
#: Lines that must share a combination of answers before it is released.
MIN_GROUP = 5


def released_cells(cells: DataFrame, *, min_group: int = MIN_GROUP) -> DataFrame:
    """For each combination of the identifying answers, how many of them its lines may show.

    ``cells`` holds the combinations with their ``responder_count``. All lines of one share
    their fate, so the cascade runs on this table, whose size the codebooks and the number of
    periods bound. Column ``shown`` is 4 for a line released whole, 3 without race, 2 also
    without income, 1 also without division. Withheld combinations are left out.
    """
    shown = F.lit(None).cast("int")
    for n in range(len(IDENTIFYING), 0, -1):
        waiting = F.when(F.col("shown").isNull(), F.col("responder_count"))
        group = F.sum(waiting).over(Window.partitionBy(*IDENTIFYING[:n]))
        cells = cells.withColumn("shown", shown).withColumn("_group", group)
        shown = F.coalesce("shown", F.when(F.col("_group") >= min_group, n))
    return cells.withColumn("shown", shown).where("shown IS NOT NULL").select(*IDENTIFYING, "shown")


def anonymous_lines(lines: DataFrame, *, min_group: int = MIN_GROUP) -> DataFrame:
    """Distinct valid lines with their telephone answers, and as many of the identifying
    answers as at least ``min_group`` released lines share; the others are NULL."""
    cells = small_side(released_cells(frequency(responders(lines, IDENTIFYING), IDENTIFYING), min_group=min_group))
    raw = one_row_per_key(valid_lines(lines.select("line_id", "line")))
    rows = decode_lines(raw, names=(*IDENTIFYING, *PHONE_LABELS)).join(cells, list(IDENTIFYING))
    masked = [F.when(F.col("shown") > i, F.col(c)).alias(c) for i, c in enumerate(IDENTIFYING)]
    return rows.select("line_id", *masked, *PHONE_LABELS)


def anonymous_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the extract for public use and return it as written: no household identifiers,
    codes or raw text, and no combination of answers on fewer than five rows."""
    path = out_dir or new_output_dir(spark, "anonymous-extract")
    sinks.write_parquet(anonymous_lines(tables.survey_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


#: How the privacy loss of 1 is shared out. A responder is in one income band, one pair of
#: division and race, and one of the two telephone counts at most, so the three parts add up.
INCOME_LOSS, PAIR_LOSS, PHONE_LOSS = 0.16, 0.74, 0.1


def private_noise(loss: float, shape: tuple[int, ...]) -> np.ndarray:
    """Whole-numbered noise that lets a count change by one with a privacy loss of ``loss``.

    It is the difference of two geometric numbers, drawn from the operating system's source of
    randomness, so that no seed or input gives it away.
    """
    source = random.SystemRandom()
    geometric = lambda: math.floor(math.log(1.0 - source.random()) / -loss)
    return np.array([geometric() - geometric() for _ in range(math.prod(shape))], np.float64).reshape(shape)


def _noise_variance(loss: float) -> float:
    return 2 * math.exp(-loss) / (1 - math.exp(-loss)) ** 2


def agreeing(income: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both tables with the least change, weighed by their noise, that gives them one total."""
    v_income, v_pairs = _noise_variance(INCOME_LOSS), _noise_variance(PAIR_LOSS)
    gap = (pairs.sum() - income.sum()) / (income.size * v_income + pairs.size * v_pairs)
    return income + gap * v_income, pairs - gap * v_pairs


def noisy_report(lines: DataFrame) -> DataFrame:
    """(question, label_1, label_2, noisy_count) for all labels of the codebooks.

    Noise is drawn once, here, for the few hundred counts that the codebooks allow; drawn in
    tasks it would differ whenever a lost task is run again, and reveal more than it should.
    Every call publishes anew and adds to what is lost of the responders' privacy.
    """
    incomes, divisions, races = ([*b.values(), UNKNOWN] for b in (FAMILY_INCOME_LABELS, GEO_DIVISION_LABELS, RACE_LABELS))
    cells = materialize(report_cells(lines))
    by_income = {r[0]: r[1] for r in marginal(cells, ["family_income_range"]).collect()}
    by_pair = {(r[0], r[1]): r[2] for r in marginal(cells, ["geo_div", "race"]).collect()}
    conditions = (phone_elsewhere_accepted_condition(), phone_access_declined_condition())
    phone = cells.agg(*[F.coalesce(F.sum(F.when(c, F.col(RESPONDER_COUNT))), F.lit(0)) for c in conditions]).first()

    income = np.array([by_income.get(i, 0) for i in incomes]) + private_noise(INCOME_LOSS, (len(incomes),))
    pairs = np.array([[by_pair.get((d, r), 0) for r in races] for d in divisions])
    income, pairs = agreeing(income, pairs + private_noise(PAIR_LOSS, pairs.shape))
    found = [("q1", label, None, n) for label, n in zip(incomes, income)]
    found += [("q2", d, r, n) for d, row in zip(divisions, pairs) for r, n in zip(races, row)]
    found += [("q2", d, None, n) for d, n in zip(divisions, pairs.sum(axis=1))]
    found += [("q2", None, r, n) for r, n in zip(races, pairs.sum(axis=0))]
    found += [("q2", None, None, pairs.sum())]
    found += [(q, None, None, n + e) for q, n, e in zip(("q3", "q4"), phone, private_noise(PHONE_LOSS, (2,)))]
    rows = [(*labels, float(n)) for *labels, n in found]
    return lines.sparkSession.createDataFrame(rows, "question string, label_1 string, label_2 string, noisy_count double")


def private_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard answers with noise that hides whether any one responder took part."""
    return noisy_report(tables.survey_lines(spark, tables_dir))
