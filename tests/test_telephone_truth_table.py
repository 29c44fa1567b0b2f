"""The two telephone counts over every combination of YES, NO and Unknown answers."""

import itertools

from pyspark.sql import functions as F

from lines import with_fields
from linecodex.operators.decode import decode_lines
from linecodex.operators.tabulate import count_where
from linecodex.plans.tabulations import (
    PHONE_LABELS,
    phone_access_declined_condition,
    phone_elsewhere_accepted_condition,
)

ANSWERS = [" 1", " 2", "-1"]  # YES, NO, Unknown


def _rows(spark, combos):
    lines = [(i, with_fields((33, a), (35, b), (37, c))) for i, (a, b, c) in enumerate(combos)]
    df = spark.createDataFrame(lines, "line_id long, line string")
    return decode_lines(df, names=PHONE_LABELS)


def test_truth_table(spark):
    rows = _rows(spark, list(itertools.product(ANSWERS, repeat=3)))
    assert count_where(rows, phone_elsewhere_accepted_condition()).first()[0] == 1
    assert count_where(rows, phone_access_declined_condition()).first()[0] == 5


def test_declined_is_zero_without_refusals(spark):
    combos = [c for c in itertools.product(ANSWERS, repeat=3) if c[2] != " 2"]
    rows = _rows(spark, combos)
    result = count_where(rows, phone_access_declined_condition()).collect()
    assert len(result) == 1 and result[0]["responder_count"] == 0


def test_counts_ignore_replayed_copies(spark):
    combos = [(" 2", " 1", " 1")] * 3
    lines = [(7, with_fields((33, a), (35, b), (37, c))) for a, b, c in combos]
    df = spark.createDataFrame(lines, "line_id long, line string")
    rows = decode_lines(df, names=PHONE_LABELS)
    assert count_where(rows, phone_elsewhere_accepted_condition()).first()[0] == 1
    assert rows.where(F.col("has_telephone") == "NO").count() == 3
