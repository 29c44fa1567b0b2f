"""Impute a categorical answer from other answers, with counts computed by Spark.

The model is a ladder of "most common known value" tables, from the most specific key to
the least: first the respondent's own household (members share household-level answers
such as family income), then cells of other decoded answers, coarser at each step, and
finally the overall most common value. A prediction takes the first step whose key matches
and has enough support. Fitting is a few grouped counts; predicting is a few joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .joins import BROADCAST_MAX_BYTES, lookup_join, table_bytes


@dataclass(frozen=True)
class Step:
    """One rung of the ladder: the key columns and the least support a cell needs."""

    keys: tuple[str, ...]
    min_support: int = 1


@dataclass
class ModeModel:
    target: str
    steps: tuple[Step, ...]
    tables: tuple[DataFrame, ...]


def _counts(rows: DataFrame, keys: Sequence[str], target: str, id_col: str) -> DataFrame:
    """Distinct ids per ``keys`` and ``target``; rows that were counted before are added up."""
    n = F.count_distinct(id_col) if id_col in rows.columns else F.sum("n")
    return rows.groupBy(*keys, target).agg(n.alias("n"))


def _mode_table(counts: DataFrame, keys: Sequence[str], target: str, min_support: int) -> DataFrame:
    """Most common ``target`` per ``keys`` (ties to the smaller value), where support suffices.

    No window: the value with the largest count is picked by ``min_by`` over (-count, value).
    """
    best = counts.groupBy(*keys).agg(
        F.min_by(target, F.struct((-F.col("n")).alias("m"), F.col(target).alias("v"))).alias(target),
        F.sum("n").alias("support"),
    )
    return best.where(F.col("support") >= min_support).select(*keys, target)


def fit_modes(train: DataFrame, target: str, steps: Sequence[Step], *, id_col: str = "line_id") -> ModeModel:
    """Fit the ladder on rows whose ``target`` is known.

    The last, key-less step is always added, so every row gets a prediction. Each table has
    one row per key that occurs (per cell of a few codebooks, or per household). A step whose
    keys are among those of the step before it is counted from that step's counts, which are
    stored, not from the rows.
    """
    steps = (*steps, Step(()))
    fitted, before = [], train.select(id_col)
    for step in steps:
        source = before if {*step.keys, target} <= {*before.columns} else train
        counts = _counts(source, step.keys, target, id_col)
        if step.keys:
            before = materialize(counts)
            fitted.append(_mode_table(before, step.keys, target, step.min_support))
        else:
            fitted.append(counts.orderBy(F.col("n").desc(), F.col(target).asc()).limit(1).select(target))
    return ModeModel(target, tuple(steps), tuple(fitted))


def predict_modes(model: ModeModel, rows: DataFrame, *, out: str) -> DataFrame:
    """Add column ``out`` with the first matching step's value for every row of ``rows``."""
    result = rows
    guesses = []
    for i, (step, table) in enumerate(zip(model.steps, model.tables)):
        name = f"_guess_{i}"
        renamed = table.withColumnRenamed(model.target, name)
        if step.keys:
            result = _attach(result, renamed, step.keys, name)
        else:
            # The key-less step is one value; it travels as a literal.
            top = table.first()
            result = result.withColumn(name, F.lit(top[model.target] if top else None).cast("string"))
        guesses.append(F.col(name))
    return result.withColumn(out, F.coalesce(*guesses)).drop(*[f"_guess_{i}" for i in range(len(guesses))])


def _attach(rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    if len(keys) == 1:
        return lookup_join(rows, table, keys[0], (name,))
    # Composite keys: the table is counted and broadcast when small.
    small = table_bytes(table) <= BROADCAST_MAX_BYTES
    return rows.join(F.broadcast(table) if small else table, list(keys), "left")
