"""Row limits and samples over replayed data.

``first_distinct`` is the "any n records" of an extract; ``hash_sample`` is a Bernoulli
sample keyed by id. Both are built so that the copies of a replayed row never inflate the
result and neither ever shuffles the whole table when it does not have to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dedup import one_row_per_key


def first_distinct(rows: DataFrame, n: int, key: str = "line_id") -> DataFrame:
    """Up to ``n`` rows with distinct ``key``; which ones is open (a limit, not a sample).

    Rows are taken from the first partitions that have any. If some turn out to be copies,
    the rows still missing are taken from those with other keys, until there are ``n`` or no
    more are left. At most ``n`` rows are held at a time, and no more partitions are read
    than it takes to find them.
    """
    found: dict = {}
    while len(found) < n:
        others = rows.where(~F.col(key).isin(list(found))) if found else rows
        taken = others.take(n - len(found))
        found |= {row[key]: row for row in taken}
        if not taken:
            break
    return rows.sparkSession.createDataFrame(list(found.values()), rows.schema)


def bernoulli_by_key(key: Column, fraction: float, seed: int) -> Column:
    """True for a pseudo-random ``fraction`` of keys, the same for every copy of a key.

    The decision is a hash of the key and the seed, so it needs no shuffle, is repeated
    exactly when a lost task is rerun, and keeps or drops all copies of a replayed row
    together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 1.0:
        return F.lit(True)
    # The hash is spread evenly over all signed 64-bit numbers.
    return F.xxhash64(key, F.lit(seed)) < F.lit(int(fraction * 2**64) - 2**63)


def hash_sample(rows: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each distinct ``key`` with probability ``fraction``, then drop replayed copies.

    Sampling comes first, so the deduplication shuffles only the sampled rows.
    """
    return one_row_per_key(rows.where(bernoulli_by_key(F.col(key), fraction, seed)))
