"""Intervals, noisy counts and running reports, against plain versions. All responders are made up."""

import numpy as np
import pytest
from lines import with_fields

from linecodex.plans import intervals, release, replacements
from linecodex.plans.tabulations import report_cells, survey_report_from_cells

SCHEMA = "line_id long, line string"


def rows_of(df, *columns):
    return {tuple(r[c] for c in ("question", "label_1", "label_2")): tuple(r[c] for c in columns) for r in df.collect()}


def person(i, household, income, division="5", accepts=" 1"):
    return i, with_fields((1, household), (71, " " * 5 if not household.strip() else "00001"), (39, income), (91, division), (37, accepts))


def test_intervals_match_plain_resampling(spark):
    r = np.random.default_rng(4)
    blank, people = " " * 15, []
    for h in range(220):
        # Members of a household share their income band; some households have no id.
        band, size = f"{1 + int(r.integers(0, 3)):2}", 1 + int(r.integers(0, 5)) * int(r.random() < 0.6)
        people += [person(len(people) + k, blank if h % 10 == 0 else f"{h:015}", band, str(1 + h % 2)) for k in range(size)]
    lines = spark.createDataFrame([*people, people[3]], SCHEMA)
    got = rows_of(intervals.with_intervals(intervals.household_shares(lines)), "responder_count", "lower_count", "upper_count")
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in rows_of(survey_report_from_cells(report_cells(lines)), "responder_count").items()}
    homes = {}
    for i, line in people:
        homes.setdefault(line[:15] if line[:15].strip() else i, []).append(line[38:40])
    for band, label in ((" 1", "LESS THAN $5,000"), (" 3", "7,500 TO 9,999")):
        counts = np.array([bands.count(band) for bands in homes.values()])
        drawn = counts[r.integers(0, len(counts), (20_000, len(counts)))].sum(axis=1)
        _, low, high = got["q1", label, None]
        assert np.mean(drawn < low) <= 0.05 and np.mean(drawn <= low) >= 0.005
        assert np.mean(drawn > high) <= 0.05 and np.mean(drawn >= high) >= 0.005


def test_intervals_of_no_lines(spark):
    empty = spark.createDataFrame([], SCHEMA)
    got = rows_of(intervals.with_intervals(intervals.household_shares(empty)), "responder_count", "lower_count", "upper_count")
    assert got == {("q3", None, None): (0, 0, 0), ("q4", None, None): (0, 0, 0)}


def test_noisy_counts_agree_and_stay_near(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet")
    noisy = {k: v[0] for k, v in rows_of(release.noisy_report(lines), "noisy_count").items()}
    exact = {k: v[0] for k, v in rows_of(survey_report_from_cells(report_cells(lines), k=300), "responder_count").items()}
    assert len(noisy) == 327 and set(exact) <= set(noisy)
    total = noisy["q2", None, None]
    pairs = {k[1:]: v for k, v in noisy.items() if k[0] == "q2" and None not in k}
    assert sum(v for k, v in noisy.items() if k[0] == "q1") == pytest.approx(total, abs=1e-3) == sum(pairs.values())
    for place in (0, 1):
        for label in {k[place] for k in pairs}:
            whole = noisy[("q2", label, None) if place == 0 else ("q2", None, label)]
            assert whole == pytest.approx(sum(v for k, v in pairs.items() if k[place] == label), abs=1e-3)
    assert np.mean([abs(pairs[k] - exact.get(("q2", *k), 0)) for k in pairs]) < 4
    assert noisy != {k: v[0] for k, v in rows_of(release.noisy_report(lines), "noisy_count").items()}


def test_noise_is_spread_as_stated():
    noise = release.private_noise(0.5, (40_000,))
    values, counts = np.unique(noise, return_counts=True)
    share = dict(zip(values, counts / len(noise)))
    assert share[0] / share[1] == pytest.approx(np.exp(0.5), rel=0.05) == share[0] / share[-1]
    assert release.INCOME_LOSS + release.PAIR_LOSS + release.PHONE_LOSS == pytest.approx(1)


DELIVERIES = {
    "a": [person(1, "1", " 1"), person(2, "1", " 2"), person(3, "2", "16", accepts=" 2")],
    "b": [person(4, "1", " 1"), person(5, "1", " 1", "7")],  # replaces a
    "c": [person(6, "9", " 5", "3")],  # replaces b
    "d": [person(7, "9", " 5", "3"), (8, "")],
}
REPLACES = {"b": "a", "c": "b"}


@pytest.mark.parametrize("order", ["abcd", "dcba", "bacd", "cabd", "abacbcd", "cbabacd"])
def test_report_after_deliveries_in_any_order(spark, scratch, order):
    for name in order:
        replacements.work_in(scratch + "/ledger", name, spark.createDataFrame(DELIVERIES[name], SCHEMA), replaces=REPLACES.get(name))
    left = spark.createDataFrame(DELIVERIES["c"] + DELIVERIES["d"], SCHEMA)
    expected = rows_of(survey_report_from_cells(report_cells(left)), "responder_count")
    assert rows_of(replacements.current_report(spark, scratch + "/ledger"), "responder_count") == expected


@pytest.mark.parametrize("order,backlog", [("abcd", 4), ("dcba", 4), ("cabd", 2), ("bcad", 3), ("dcab", 1)])
def test_a_backlog_is_worked_in_as_if_one_by_one(spark, scratch, order, backlog):
    names, later = order[:backlog], order[backlog:]
    lines = spark.createDataFrame([(n, *row) for n in names for row in DELIVERIES[n]], f"delivery string, {SCHEMA}")
    known = [(n, REPLACES.get(n), i) for i, n in enumerate(names, 1)]
    deliveries = spark.createDataFrame(known, "delivery string, replaces string, place int")
    for _ in range(2):  # the second time changes nothing
        replacements.work_in_backlog(scratch + "/ledger", lines, deliveries)
    for name in later:
        replacements.work_in(scratch + "/ledger", name, spark.createDataFrame(DELIVERIES[name], SCHEMA), replaces=REPLACES.get(name))
    left = spark.createDataFrame(DELIVERIES["c"] + DELIVERIES["d"], SCHEMA)
    expected = rows_of(survey_report_from_cells(report_cells(left)), "responder_count")
    assert rows_of(replacements.current_report(spark, scratch + "/ledger"), "responder_count") == expected
