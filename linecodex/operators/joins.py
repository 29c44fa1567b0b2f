"""Attach columns of a keyed dimension table (such as the delivery manifest) to large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ..session import materialize

#: Largest dimension (in bytes of its values) that is broadcast to every task, not shuffled.
BROADCAST_MAX_BYTES = 32 << 20


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(kind, ArrayType):
        fields = len(kind.elementType) + 2 if isinstance(kind.elementType, StructType) else 1
        return F.coalesce(F.size(value), F.lit(0)) * 8 * fields + 16
    return F.lit(8)


def table_bytes(table: DataFrame) -> int:
    """About how much memory the rows of ``table`` take, from the lengths of their values."""
    row = sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in table.schema), F.lit(16))
    return table.agg(F.sum(row.cast("long"))).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    how: str = "left",
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Add ``columns`` of ``dimension`` (unique on ``key``) to ``rows`` by equal ``key``.

    * The dimension is measured first and broadcast only when its values take at most
      ``broadcast_max_bytes``; the whole join then runs map-side, untouched by skew,
      and rows with a NULL key simply find no match.
    * A larger dimension is joined by shuffle. Rows with a NULL key can match nothing, so
      they bypass that join (a left join gives them NULL columns) and a NULL key holding a
      large share of rows never lands in one join task. Adaptive execution splits a real
      key that holds an outsized share of ``rows`` across several tasks.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    dim = dimension.select(key, *columns)
    if table_bytes(dim) <= broadcast_max_bytes:
        return rows.join(F.broadcast(dim), on=key, how=how)
    joined = rows.where(F.col(key).isNotNull()).join(dim, on=key, how=how)
    if how == "inner":
        return joined
    unkeyed = rows.where(F.col(key).isNull())
    for c in columns:
        unkeyed = unkeyed.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return joined.unionByName(unkeyed)


def small_side(table: DataFrame, *, broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``table``, computed once, and marked for broadcast when its size allows.

    For tables derived from large inputs (such as keys found by an aggregation): a reliable
    checkpoint in the shared folder materializes it, so measuring it and joining with it read
    the same stored rows instead of computing the aggregation twice. A table too large to
    broadcast is joined by shuffle; which way, and how skewed keys are split, is left to
    adaptive execution, as a hash table of one key's rows might not fit a task.
    """
    stored = materialize(table)
    if table_bytes(stored) <= broadcast_max_bytes:
        return F.broadcast(stored)
    return stored
