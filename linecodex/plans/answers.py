"""What responders' answers say together: unusual combinations, reasons to decline, typical profiles."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..household_survey import LABEL_ORDER
from ..operators.decode import decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.label_models import LabelPlaces, summed
from ..operators.tabulate import RESPONDER_COUNT, frequency
from ..session import materialize, new_output_dir
from ..sources import sinks, tables
from .tabulations import PHONE_LABELS, phone_access_declined_condition, responders


def _labelled(lines: DataFrame) -> DataFrame:
    """line_id and the ten labels of every distinct valid line."""
    return decode_lines(one_row_per_key(valid_lines(lines.select("line_id", "line"))), names=LABEL_ORDER)


# --- unusual combinations -------------------------------------------------------------------


def likeliest_tree(pairs: np.ndarray, places: LabelPlaces) -> list[tuple[str, str]]:
    """(parent, child) links of the tree of fields under which the lines are most probable.

    ``pairs`` counts lines per pair of labels. The mean surprise falls by the mutual information
    of each linked pair of fields, so the tree that links the most of it is the best one; it is
    grown from the first field, one link at a time.
    """
    total = pairs[places.of_field(places.fields[0]), places.of_field(places.fields[0])].sum()
    share = pairs / total

    def information(a: str, b: str) -> float:
        both = share[places.of_field(a), places.of_field(b)]
        alone = np.outer(both.sum(axis=1), both.sum(axis=0))
        seen = both > 0
        return float((both[seen] * np.log(both[seen] / alone[seen])).sum())

    joined, links = [places.fields[0]], []
    while len(joined) < len(places.fields):
        waiting = [f for f in places.fields if f not in joined]
        parent, child = max(((a, b) for a in joined for b in waiting), key=lambda link: information(*link))
        links.append((parent, child))
        joined.append(child)
    return links


def surprises(lines: DataFrame) -> DataFrame:
    """(line_id, surprise): minus the log-probability of each valid line's ten labels.

    Pairs of labels are counted over combinations of answers, which are far fewer than lines.
    Each link of the tree then gives a small table of costs that is joined to the lines.
    """
    places = LabelPlaces(LABEL_ORDER)

    def count_pairs(cells: pd.DataFrame) -> np.ndarray:
        at, n = places.of_rows(cells), cells[RESPONDER_COUNT].to_numpy(np.float64)
        both = at[:, :, None] * places.size + at[:, None, :]
        return np.bincount(both.ravel(), np.repeat(n, both[0].size), places.size**2)

    cells = frequency(responders(lines, LABEL_ORDER), LABEL_ORDER)
    pairs = summed(cells, count_pairs, places.size**2).reshape(places.size, -1)
    found, cost = _labelled(lines), F.lit(0.0)
    if not pairs.any():
        return found.select("line_id", cost.alias("surprise"))
    names = [label for _, label in places.labels]
    for i, (parent, child) in enumerate(likeliest_tree(pairs, places)):
        above, below = places.of_field(parent), places.of_field(child)
        both = pairs[above, below]
        # The first link also carries how rare the label at the root is.
        given = both.sum(axis=1, keepdims=True) if i else both.sum()
        a, b = np.nonzero(both)
        costs = -np.log((both / np.where(given > 0, given, 1))[a, b]) + 0.0
        rows = [(names[above.start + x], names[below.start + y], float(c)) for x, y, c in zip(a, b, costs)]
        table = lines.sparkSession.createDataFrame(rows, f"{parent} string, {child} string, cost_{i} double")
        found = found.join(F.broadcast(table), [parent, child])  # as many rows as pairs of two codebooks at most
        cost = cost + F.col(f"cost_{i}")
    return found.select("line_id", cost.alias("surprise"))


def implausible_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each responder's combination of answers is, to review likely miscoded records first."""
    return surprises(tables.survey_lines(spark, tables_dir))


# --- reasons to decline a telephone interview -----------------------------------------------

REASONS = ("geo_div", "race", "family_income_range", "household_type", "type_of_housing_unit", "type_of_interview")


def fit_effects(cells: DataFrame, places: LabelPlaces) -> np.ndarray:
    """The constant and one effect per label that explain best who declines.

    Newton's method on the penalised log-likelihood, which has one maximum. Each step adds up
    slope and curvature over the cells (``n`` lines, ``declined`` of them).
    """
    size = places.size + 1
    beta = np.zeros(size)
    penalty = np.append(0.0, np.ones(places.size))

    def derivatives(rows: pd.DataFrame) -> np.ndarray:
        at = np.column_stack([np.zeros(len(rows), np.int64), places.of_rows(rows) + 1])
        n, chance = rows["n"].to_numpy(np.float64), 1 / (1 + np.exp(-beta[at].sum(axis=1)))
        off, spread = rows["declined"].to_numpy(np.float64) - n * chance, n * chance * (1 - chance)
        slope = np.bincount(at.ravel(), np.repeat(off, at.shape[1]), size)
        both = at[:, :, None] * size + at[:, None, :]
        return np.append(slope, np.bincount(both.ravel(), np.repeat(spread, both[0].size), size**2))

    for _ in range(50):
        sums = summed(cells, derivatives, size + size**2)
        step = np.linalg.solve(sums[size:].reshape(size, size) + np.diag(penalty), sums[:size] - penalty * beta)
        # Far from the maximum a full step could overshoot.
        beta = beta + step * min(1.0, 4 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-10:
            break
    return beta


def decline_effects(lines: DataFrame) -> DataFrame:
    """(field, label, responders, declined, odds_factor) among lines with telephone access that
    accepted or declined a telephone interview; no rows if nobody did either."""
    reached = (F.col("has_telephone") == "YES") | (F.col("has_telephone_reachable") == "YES")
    answered = responders(lines, (*PHONE_LABELS, *REASONS)).where(reached & F.col("is_telephone_acceptable").isin("YES", "NO"))
    counts = frequency(answered.withColumn("no", phone_access_declined_condition()), [*REASONS, "no"], count_name="k")
    cells = counts.groupBy(*REASONS).agg(F.sum("k").alias("n"), F.sum(F.when(F.col("no"), F.col("k")).otherwise(0)).alias("declined"))
    cells, places = materialize(cells), LabelPlaces(REASONS)

    def count(rows: pd.DataFrame) -> np.ndarray:
        at = places.of_rows(rows).ravel()
        return np.concatenate([np.bincount(at, np.repeat(rows[c].to_numpy(np.float64), len(REASONS)), places.size) for c in ("n", "declined")])

    n, declined = summed(cells, count, 2 * places.size).reshape(2, -1)
    found = []
    if 0 < declined.sum() < n.sum():
        factors = np.exp(fit_effects(cells, places)[1:])
        found = [(*places.labels[i], int(n[i]), int(declined[i]), float(factors[i])) for i in np.flatnonzero(n)]
    return lines.sparkSession.createDataFrame(found, "field string, label string, responders long, declined long, odds_factor double")


def decline_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which answers go with declining a telephone interview, other answers held equal."""
    return decline_effects(tables.survey_lines(spark, tables_dir))


# --- typical profiles -----------------------------------------------------------------------

PROFILES = 4
#: Combinations of answers that the first guess is fitted on; the fit itself uses all of them.
GUESS_ROWS = 20_000
_STARTS, _GUESS_STEPS, _STEPS, _SETTLED = 6, 150, 100, 0.002


class Profiles:
    """A mixture of profiles within which the labels are independent."""

    def __init__(self, places: LabelPlaces, counts: np.ndarray):
        """From the lines of each profile per label (profiles by places)."""
        self.places = places
        first = places.of_field(places.fields[0])
        self.share = counts[:, first].sum(axis=1) / counts[:, first].sum()
        self.probability = np.empty_like(counts)
        for field in places.fields:
            own = counts[:, places.of_field(field)]
            self.probability[:, places.of_field(field)] = own / np.maximum(own.sum(axis=1, keepdims=True), 1e-300)

    def split(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How likely each row belongs to each profile, and the log-likelihood of each row."""
        with np.errstate(divide="ignore"):
            logs = np.log(self.share) + np.log(self.probability)[:, at].sum(axis=2).T
        most = logs.max(axis=1, keepdims=True)
        parts = np.exp(logs - most)
        total = parts.sum(axis=1, keepdims=True)
        return parts / total, (most + np.log(total))[:, 0]

    def counts(self, at: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Lines per profile and label when each row is divided among the profiles."""
        parts = self.split(at)[0] * n[:, None]
        return np.stack([np.bincount(at.ravel(), np.repeat(p, at.shape[1]), self.places.size) for p in parts.T])

    def change(self, other: Profiles) -> float:
        return float(max(np.abs(self.share - other.share).max(), np.abs(self.probability - other.probability).max()))


def _first_guess(cells: pd.DataFrame, places: LabelPlaces, profiles: int) -> Profiles:
    """The best of several random starts on some of the combinations."""
    at, n = places.of_rows(cells), cells[RESPONDER_COUNT].to_numpy(np.float64)
    guesses = []
    for seed in range(_STARTS):
        parts = np.random.default_rng(seed).dirichlet(np.ones(profiles), len(n)) * n[:, None]
        model = Profiles(places, np.stack([np.bincount(at.ravel(), np.repeat(p, at.shape[1]), places.size) for p in parts.T]))
        for _ in range(_GUESS_STEPS):
            model = Profiles(places, model.counts(at, n))
        guesses.append((float(model.split(at)[1] @ n), seed, model))
    return max(guesses, key=lambda g: g[:2])[2]


def fit_profiles(cells: DataFrame, *, profiles: int = PROFILES) -> Profiles | None:
    """Fit profiles to combinations of the ten labels with their ``responder_count``.

    Expectation maximisation: each step divides all combinations among the profiles and counts
    anew, until a step changes no share or probability by more than a little. None without lines.
    """
    places = LabelPlaces(LABEL_ORDER)
    share = min(1.0, GUESS_ROWS / max(1, cells.count()))
    some = cells.where(F.xxhash64(*LABEL_ORDER) < int(share * 2**64) - 2**63) if share < 1 else cells
    some = some.orderBy(*LABEL_ORDER).toPandas()
    if some.empty:
        return None
    model = _first_guess(some, places, profiles)
    for _ in range(_STEPS):
        work = lambda rows: model.counts(places.of_rows(rows), rows[RESPONDER_COUNT].to_numpy(np.float64)).ravel()
        before, model = model, Profiles(places, summed(cells, work, profiles * places.size).reshape(profiles, -1))
        if model.change(before) < _SETTLED:
            break
    order = np.argsort(-model.share, kind="stable")
    model.share, model.probability = model.share[order], model.probability[order]
    return model


def assign_profiles(lines: DataFrame, model: Profiles) -> DataFrame:
    """(line_id, profile): the most likely profile of each valid line, counted from 1."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                parts, _ = model.split(model.places.of_rows(batch))
                yield pd.DataFrame({"line_id": batch["line_id"], "profile": parts.argmax(axis=1) + 1})

    return _labelled(lines).mapInPandas(assign, "line_id long, profile long")


def answer_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Describe four typical answer profiles: one row per profile, field and label.

    Each line's most likely profile is written to the folder ``lines`` below ``out_dir``.
    """
    lines = tables.survey_lines(spark, tables_dir)
    cells = materialize(frequency(responders(lines, LABEL_ORDER), LABEL_ORDER))
    model, found = fit_profiles(cells), []
    if model:
        sinks.write_parquet(assign_profiles(lines, model), os.path.join(out_dir or new_output_dir(spark, "answer-profiles"), "lines"))
        for i, label in enumerate(model.places.labels):
            if model.probability[:, i].any():
                found += [(k + 1, float(model.share[k]), *label, float(model.probability[k, i])) for k in range(len(model.share))]
    return spark.createDataFrame(found, "profile long, share double, field string, label string, probability double")
