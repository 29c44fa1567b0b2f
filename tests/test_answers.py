"""Models over combinations of answers, against plain versions. All responders are made up."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from lines import with_fields

from linecodex.household_survey import LABEL_ORDER
from linecodex.operators.decode import decode_lines
from linecodex.operators.label_models import LabelPlaces
from linecodex.plans import answers

POSITIONS = {
    "final_survey_outcome": 24, "type_of_housing_unit": 31, "has_telephone": 33, "has_telephone_reachable": 35,
    "is_telephone_acceptable": 37, "family_income_range": 39, "household_type": 61, "type_of_interview": 65,
    "geo_div": 91, "race": 139,
}


def table(spark, people):
    """Lines of people given as {label: code}; one line is replayed, one cannot be decoded."""
    rows = [(i, with_fields(*[(POSITIONS[f], c) for f, c in person.items()])) for i, person in enumerate(people)]
    return spark.createDataFrame([*rows, *rows[:1], (9999, "")], "line_id long, line string")


def labelled(lines):
    rows = decode_lines(lines.where("line != ''").distinct(), names=LABEL_ORDER).collect()
    return {r["line_id"]: tuple(r[c] for c in LABEL_ORDER) for r in rows}


@pytest.fixture(scope="module")
def people():
    r = np.random.default_rng(8)
    found = []
    for _ in range(300):
        division, phone = int(r.integers(1, 5)), int(r.integers(1, 3))
        found.append({
            "geo_div": str(division),
            "race": f"{min(division + int(r.random() < 0.2), 4):02}",
            "has_telephone": f" {phone}",
            "has_telephone_reachable": f" {1 if r.random() < 0.7 else 3 - phone}",
            "is_telephone_acceptable": f" {1 + int(r.random() < 0.15 * division)}",
            "family_income_range": f"{1 + int(r.integers(0, 2)) + 3 * phone:2}",
            "type_of_interview": f" {phone}",
        })
    return found


def test_surprise_is_that_of_the_best_tree(spark, people):
    lines = table(spark, people)
    labels = labelled(lines)
    got = {r[0]: r[1] for r in answers.surprises(lines).collect()}
    n = len(labels)
    single = [Counter(v[i] for v in labels.values()) for i in range(10)]
    double = {(i, j): Counter((v[i], v[j]) for v in labels.values()) for i, j in itertools.combinations(range(10), 2)}
    gain = {link: sum(c * math.log(c * n / single[link[0]][a] / single[link[1]][b]) for (a, b), c in pairs.items()) / n for link, pairs in double.items()}
    group, tree = list(range(10)), []
    for i, j in sorted(gain, key=gain.get, reverse=True):
        if group[i] != group[j]:
            tree.append((i, j))
            group = [group[i] if g == group[j] else g for g in group]
    mean = sum(-sum(c * math.log(c / n) for c in s.values()) / n for s in single) - sum(gain[t] for t in tree)
    assert set(got) == set(labels) and min(got.values()) >= 0
    assert np.mean(list(got.values())) == pytest.approx(mean)
    by_labels = {}
    for i, surprise in got.items():
        assert by_labels.setdefault(labels[i], surprise) == surprise


def test_tree_is_the_best_of_all(people):
    places = LabelPlaces(("geo_div", "race", "has_telephone", "type_of_interview"))
    rows = pd.DataFrame([{f: places.labels[places.of_field(f).start + int(p[f]) - 1][1] for f in places.fields} for p in people])
    at = places.of_rows(rows)
    pairs = np.zeros((places.size, places.size))
    for row in at:
        pairs[np.ix_(row, row)] += 1

    def likelihood(links):
        share = pairs / len(rows)
        return sum(sum(math.log(share[r[a], r[b]] / share[r[a], r[a]] / share[r[b], r[b]]) for a, b in links) for r in at)

    # Three links that reach all four fields are a tree.
    trees = [t for t in itertools.combinations(itertools.combinations(range(4), 2), 3) if {x for link in t for x in link} == {0, 1, 2, 3}]
    found = [tuple(places.fields.index(f) for f in link) for link in answers.likeliest_tree(pairs, places)]
    assert likelihood(found) == pytest.approx(max(likelihood(t) for t in trees))


def test_effects_are_those_of_a_plain_fit(spark, people):
    got = answers.decline_effects(table(spark, people)).toPandas()
    asked = [p for p in people if " 1" in (p["has_telephone"], p["has_telephone_reachable"])]
    names = sorted(set(zip(got["field"], got["label"])))
    labels = [v for i, v in labelled(table(spark, people)).items() if people[i] in asked]
    x = np.array([[float(v[LABEL_ORDER.index(f)] == label) for f, label in names] for v in labels])
    y = np.array([float(v[LABEL_ORDER.index("is_telephone_acceptable")] == "NO") for v in labels])
    constant, effects = 0.0, np.zeros(len(names))
    for _ in range(20_000):  # plain gradient ascent
        off = y - 1 / (1 + np.exp(-(constant + x @ effects)))
        constant, effects = constant + 0.004 * off.sum(), effects + 0.004 * (x.T @ off - effects)
    factors = dict(zip(names, np.exp(effects)))
    assert {(r.field, r.label): r.odds_factor for r in got.itertuples()} == pytest.approx(factors, rel=1e-3)
    assert got.groupby("field")["responders"].sum().eq(len(asked)).all() and got.groupby("field")["declined"].sum().eq(y.sum()).all()
    assert got.groupby("field")["odds_factor"].prod().to_numpy() == pytest.approx(np.ones(6))
    assert answers.decline_effects(table(spark, [{**p, "is_telephone_acceptable": " 1"} for p in people[:9]])).count() == 0


def test_profiles_find_planted_groups(spark, scratch, data_root):
    r = np.random.default_rng(3)
    kinds = [{"geo_div": str(k), "race": f"{k:02}", "household_type": f" {k}", "family_income_range": f"{k:2}", "type_of_housing_unit": f" {k}"} for k in (1, 2, 3, 4)]
    of = r.choice(4, 400, p=[0.4, 0.3, 0.2, 0.1])
    planted = [{f: c if r.random() < 0.9 else kinds[r.integers(0, 4)][f] for f, c in kinds[k].items()} for k in of]
    path = os.path.join(scratch, "survey_lines.parquet")
    table(spark, planted).write.parquet(path)
    found = answers.answer_profiles(spark, scratch, out_dir=os.path.join(scratch, "out")).toPandas()
    shares = found.groupby("profile")["share"].first()
    assert shares.is_monotonic_decreasing and shares.sum() == pytest.approx(1)
    assert shares.to_numpy() == pytest.approx(np.sort(np.bincount(of) / 400)[::-1], abs=0.03)
    assert found.groupby(["profile", "field"])["probability"].sum().to_numpy() == pytest.approx(np.ones(40))
    lines = {x["line_id"]: x["profile"] for x in spark.read.parquet(os.path.join(scratch, "out", "lines")).collect()}
    order = np.argsort(-np.bincount(of))
    assert len(lines) == 400 and np.mean([order[lines[i] - 1] == k for i, k in enumerate(of)]) > 0.95


def test_profiles_are_settled_and_explain_the_survey(spark, tiny):
    found = answers.answer_profiles(spark, tiny).toPandas()
    share = found.groupby("profile")["share"].first().to_numpy()
    chance = {key: rows["probability"].to_numpy() for key, rows in found.sort_values("profile").groupby(["field", "label"])}
    labels = list(labelled(spark.read.parquet(f"{tiny}/survey_lines.parquet").select("line_id", "line").where("length(line) > 100")).values())
    labels = [v for v in labels if None not in v]
    parts = np.array([share * np.prod([chance[f, v] for f, v in zip(LABEL_ORDER, row)], axis=0) for row in labels])
    alone = [Counter(column) for column in zip(*labels)]
    single = np.mean([sum(math.log(c[v] / len(labels)) for c, v in zip(alone, row)) for row in labels])
    assert np.log(parts.sum(axis=1)).mean() > single + 0.2
    parts /= parts.sum(axis=1, keepdims=True)
    assert np.abs(parts.mean(axis=0) - share).max() < 0.01


@pytest.mark.parametrize("job", [answers.surprises, answers.decline_effects])
def test_no_lines(spark, job):
    assert job(spark.createDataFrame([], "line_id long, line string")).count() == 0
