"""Weights of completed interviews, against a plain fit line by line."""

from collections import defaultdict

import pytest
from lines import with_fields

from linecodex.plans.weights import weighted_lines

# Made-up responders: (line_id, division, housing unit, outcome, month).
ROWS = [
    (1, "1", " 1", "201", "12"), (2, "1", " 1", "218", "12"), (3, "1", " 5", "001", "12"), (4, "2", " 1", "203", "12"),
    (5, "2", " 5", "216", "12"), (6, "2", " 5", "201", "12"), (7, "2", " 5", "201", "12"), (8, "3", " 1", "218", "12"),
    (9, "1", " 1", "226", "12"), (10, "1", " 1", "201", "11"), (11, "4", " 7", "218", "11"),
]


def line_by_line(rows):
    weight = {r[0]: 1.0 for r in rows if r[3] in ("001", "201", "203")}
    eligible = [r for r in rows if r[3] != "226"]
    for _ in range(30):
        for field in (1, 2):
            sums, totals = defaultdict(float), defaultdict(int)
            for r in eligible:
                totals[r[field], r[4]] += 1
                sums[r[field], r[4]] += weight.get(r[0], 0)
            for r in eligible:
                if r[0] in weight:
                    weight[r[0]] *= totals[r[field], r[4]] / sums[r[field], r[4]]
    return weight


def test_weights_match_a_fit_line_by_line(spark):
    lines = [(i, with_fields((91, d), (31, h), (24, o), (16, m))) for i, d, h, o, m in ROWS]
    table = spark.createDataFrame([*lines, lines[0], (99, "")], "line_id long, line string")  # a replay, an empty line
    got = {r["line_id"]: r["weight"] for r in weighted_lines(table).collect()}
    assert got == pytest.approx(line_by_line(ROWS))


def test_no_lines_give_no_weights(spark):
    assert weighted_lines(spark.createDataFrame([], "line_id long, line string")).count() == 0
