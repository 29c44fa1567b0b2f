"""The four standard answers with confidence intervals that respect households.

Members of a household answer alike, so responders aren't drawn independently; households are.
The interval of a count holds the middle 95% of what it would be if as many households were
drawn with replacement. That needs no repeated passes over the data: a count's spread follows
from how many households add one, two or more lines to it, a small table for every row of the
report, from which the draws are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..household_survey import BLANK_HOUSEHOLD_ID
from ..operators.packed_labels import PackedLabels
from ..operators.tabulate import RESPONDER_COUNT, frequency, top_k
from ..session import materialize
from ..sources import tables
from .tabulations import REPORT_LABELS, phone_access_declined_condition, phone_elsewhere_accepted_condition, responders

HOUSEHOLD_ID = "full_household_identifier"
ROW = ("question", "label_1", "label_2")
DRAWS, LEVEL, SEED = 20_000, 0.95, 11
LINES_PER_TASK = 200_000


def household_shares(lines: DataFrame) -> DataFrame:
    """(question, label_1, label_2, size, households): how many households have ``size`` lines
    in each row of the report; question ``all`` counts every household once.

    Lines with a blank id are households of their own, so they are only counted.
    """
    packed = PackedLabels(REPORT_LABELS)
    phones = F.when(phone_elsewhere_accepted_condition(), 1).otherwise(0) + F.when(phone_access_declined_condition(), 2).otherwise(0)
    members = responders(lines, (HOUSEHOLD_ID, *REPORT_LABELS)).select("line_id", HOUSEHOLD_ID, packed.pack().alias("labels"), phones.alias("phones"))
    cells = frequency(members, [HOUSEHOLD_ID, "labels", "phones"], count_name="n")
    # As many tasks as the lines need: each holds the counts of about so many lines' households.
    cells = cells.repartition(lines.count() // LINES_PER_TASK + 1, HOUSEHOLD_ID)
    # Until households are counted, a row of the report is its question and the numbers of its labels.
    place = lambda field: packed.place(F.col("labels"), field)
    none = F.lit(-1)

    def row(question: int, label_1=none, label_2=none, counts=F.lit(True)):
        number = (F.lit(question) * 1000 + label_1 + 1) * 1000 + label_2 + 1
        return F.struct(number.cast("long").alias("row"), F.when(counts, F.col("n")).otherwise(0).alias("n"))

    rows = F.array(
        row(0),
        row(1, place("family_income_range")),
        row(2, place("geo_div"), place("race")),
        row(3, counts=F.col("phones").bitwiseAND(1) > 0),
        row(4, counts=F.col("phones").bitwiseAND(2) > 0),
    )
    per_household = cells.select(HOUSEHOLD_ID, F.inline(rows)).groupBy(HOUSEHOLD_ID, "row").agg(F.sum("n").alias("n"))
    blank = F.col(HOUSEHOLD_ID) == BLANK_HOUSEHOLD_ID
    sized = per_household.select("row", F.when(blank, 1).otherwise(F.col("n")).alias("size"), F.when(blank, F.col("n")).otherwise(1).alias("households"))
    counted = sized.groupBy("row", "size").agg(F.sum("households").alias("households"))
    question = F.floor(F.col("row") / 1_000_000).cast("int")
    first, second = (F.floor(F.col("row") / 1000) % 1000 - 1).cast("int"), (F.col("row") % 1000 - 1).cast("int")
    return counted.select(
        F.get(F.array(*map(F.lit, ("all", "q1", "q2", "q3", "q4"))), question).alias("question"),
        F.when(question == 1, packed.label(first, "family_income_range")).when(question == 2, packed.label(first, "geo_div")).alias("label_1"),
        F.when(question == 2, packed.label(second, "race")).alias("label_2"),
        "size",
        "households",
    )


def interval(sizes: np.ndarray, households: np.ndarray, total: int, rng: np.random.Generator) -> tuple[float, float]:
    """Bounds of the middle 95% of a count when ``total`` households are drawn anew."""
    counts, left, share = np.zeros(DRAWS, np.int64), np.full(DRAWS, total), 1.0
    for size, n in zip(sizes, households):
        # Of the draws not yet given to another size, each falls to this one with the same chance.
        drawn = rng.binomial(left, min(1.0, n / total / share)) if share > 0 else 0
        counts, left, share = counts + size * drawn, left - drawn, share - n / total
    low, high = np.quantile(counts, [(1 - LEVEL) / 2, (1 + LEVEL) / 2], method="inverted_cdf")
    return float(low), float(high)


def with_intervals(shares: DataFrame, k: int = 10) -> DataFrame:
    """The report's rows from :func:`household_shares`, with ``lower_count`` and ``upper_count``."""
    no_lines = shares.sparkSession.createDataFrame([("q3", None, None, 0, 0), ("q4", None, None, 0, 0)], shares.schema)
    counts = shares.union(no_lines).groupBy(*ROW).agg(
        F.sum(F.col("size") * F.col("households")).cast("long").alias(RESPONDER_COUNT),
        F.sort_array(F.collect_list(F.struct("size", "households"))).alias("shares"),
    )
    total = shares.where("question = 'all'").agg(F.sum("households")).first()[0] or 0
    top = top_k(counts.where("question = 'q2'"), RESPONDER_COUNT, ["label_1", "label_2"], k)
    rows = counts.where("question NOT IN ('all', 'q2')").unionByName(top)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = []
            for row in batch["shares"]:
                some = [(s["size"], s["households"]) for s in row if s["size"] and s["households"]]
                sizes, households = np.array(some, np.int64).reshape(-1, 2).T
                bounds.append(interval(sizes, households, total, np.random.default_rng(SEED)))
            yield batch.drop(columns="shares").assign(lower_count=[b[0] for b in bounds], upper_count=[b[1] for b in bounds])

    return rows.mapInPandas(add, f"question string, label_1 string, label_2 string, {RESPONDER_COUNT} long, lower_count double, upper_count double")


def report_with_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the standard report, each with its 95% confidence interval."""
    return with_intervals(materialize(household_shares(tables.survey_lines(spark, tables_dir))))
