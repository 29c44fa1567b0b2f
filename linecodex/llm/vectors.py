"""What the operators on embeddings agree on: which vectors can be used, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is there and holds only finite numbers; never NULL."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def common_length(vectors: DataFrame, column: str) -> int:
    """How many components most vectors have (ties: the fewest); 0 for an empty table."""
    sizes = vectors.groupBy(F.size(column).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), "size").first()
    return found["size"] if found else 0


def matrix(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The lists of one column, all of the same length, as rows of a matrix."""
    values = table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(kind).reshape(len(table), -1)
