"""Frequency tables, filtered counts and top-k over decoded rows.

A responder is a distinct ``line_id``. Every count here is ``count(DISTINCT id)``, which
Spark plans as two aggregations: the first is keyed by (group, id) and spreads even a
group holding a third of all rows over every task; the second is keyed by the group alone
and receives one partial count per task and group. Only the group keys and the id cross
the network, never whole records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESPONDER_COUNT = "responder_count"


def frequency(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    id_col: str = "line_id",
    count_name: str = RESPONDER_COUNT,
) -> DataFrame:
    """One row per combination of ``keys`` that occurs, with its number of distinct ids."""
    return rows.groupBy(*keys).agg(F.count_distinct(id_col).alias(count_name))


def count_where(
    rows: DataFrame,
    condition: Column,
    *,
    id_col: str = "line_id",
    count_name: str = RESPONDER_COUNT,
) -> DataFrame:
    """Always one row: the number of distinct ids among rows meeting ``condition`` (0 if none)."""
    return rows.where(condition).agg(F.count_distinct(id_col).alias(count_name))


def all_equal(**labels: str) -> Column:
    """Conjunction of exact, case-sensitive label equalities, e.g. ``has_telephone='NO'``."""
    out = None
    for column, value in labels.items():
        term = F.col(column) == F.lit(value)
        out = term if out is None else out & term
    if out is None:
        raise ValueError("all_equal needs at least one column")
    return out


def any_of(*conditions: Column) -> Column:
    """Disjunction of conditions; a row meeting several counts once."""
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def marginal(cells: DataFrame, keys: Sequence[str], *, measure: str = RESPONDER_COUNT, name: str | None = None) -> DataFrame:
    """Sum a cell table down to ``keys``. Cells must come from :func:`frequency` over disjoint ids."""
    return cells.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(name or measure))


def top_k(table: DataFrame, measure: str, tie_keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ``tie_keys`` ascending.

    Planned as a bounded top-k per task and one merge, never a full sort.
    """
    order = [F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]]
    return table.orderBy(*order).limit(k)


def top_k_per_group(
    table: DataFrame,
    group: Sequence[str],
    measure: str,
    tie_keys: Sequence[str],
    k: int,
    *,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the ``k`` largest rows of each group, numbered 1 to k.

    Meant for already aggregated tables, whose size is bounded by the number of groups.
    """
    window = Window.partitionBy(*group).orderBy(
        F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]
    )
    return table.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= k)


def with_share(table: DataFrame, group: Sequence[str], measure: str, *, share_name: str = "share") -> DataFrame:
    """Add each row's fraction of its group's total ``measure``; shares in a group sum to 1."""
    total = F.sum(measure).over(Window.partitionBy(*group))
    return table.withColumn(share_name, F.col(measure).cast("double") / total)
