"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has 64 bits. Each shingle of ``words`` consecutive words (repeats
included) is hashed; a bit is set when it is set in more than half of the hashes. Fingerprints
within ``distance`` bits are linked, and linked documents form groups.

Finding the links: the fingerprint is cut into 32 segments of two bits, and the number of
set bits of each segment makes a point in a 32-dimensional grid. The Manhattan distance of
two points is never above the Hamming distance of their fingerprints. So when the segments
are dealt out to ``distance + 3`` blocks, fingerprints within reach agree in the counts of
at least three whole blocks. One grid cell per choice of three blocks brings all such pairs
together; within a cell the Manhattan distance sorts out most pairs and the exact bit
distance decides.

Counts are kept as a thermometer code (0: 00, 1: 01, 2: 11), in which the Manhattan distance
is the number of differing bits.

Defined cases: a text with fewer words than a shingle is one shingle; a text without words
(also NULL) has fingerprint zero, which is linked like any other; equal fingerprints are
always linked; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .text import utf8_words

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Blocks that must agree in one grid cell.
_CELL_BLOCKS = 3
#: Shingle hashes counted at a time, which bounds the memory that a long text takes.
_SLICE = 1 << 16
#: Links gathered before they are reduced to one per document.
_LINKS = 1 << 21


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    tokens = utf8_words(text)
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SLICE):
        shingles = (b" ".join(tokens[i : i + words]) for i in range(start, min(n, start + _SLICE)))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row of ``docs``; other columns are ignored."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    hashed = F.pandas_udf(of_batches, "long")
    return docs.select("doc_id", hashed(F.col("text").cast("string")).alias("bits"))


def _thermometer(bits: Column) -> Column:
    low, high = 0x5555555555555555, -0x5555555555555556
    either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(low))
    return either.bitwiseOR(bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(high)))


def _cell_masks(distance: int) -> list[int]:
    blocks = [0] * (distance + _CELL_BLOCKS)
    for segment in range(32):
        blocks[segment % len(blocks)] |= 3 << (2 * segment)
    masks = [sum(chosen) for chosen in combinations(blocks, _CELL_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def smallest_members(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` nodes' components under the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while not np.array_equal(root, hop := root[root]):
            root = hop
        if np.array_equal(root, before):
            return root


def _links_in_cells(cells: np.ndarray, ids: np.ndarray, bits: np.ndarray, distance: int) -> pd.DataFrame:
    """Links among rows of equal cell (rows are sorted by cell), one per linked row at most."""
    points = bits | (bits >> np.uint64(1))
    points = (points & np.uint64(0x5555555555555555)) | (bits & (bits << np.uint64(1)) & np.uint64(0xAAAAAAAAAAAAAAAA))
    left, right, gathered = [np.arange(0)], [np.arange(0)], 0
    rows, step = np.arange(len(cells) - 1), 1
    while len(rows := rows[cells[rows] == cells[rows + step]]):
        near = rows[np.bitwise_count(points[rows] ^ points[rows + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        left.append(near)
        right.append(near + step)
        gathered += len(near)
        if gathered > _LINKS:
            root = smallest_members(len(cells), np.concatenate(left), np.concatenate(right))
            tied = np.flatnonzero(root != np.arange(len(root)))
            left, right, gathered = [tied], [root[tied]], 0
        step += 1
        rows = rows[rows + step < len(cells)]
    root = smallest_members(len(cells), np.concatenate(left), np.concatenate(right))
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of (id, bits) within ``distance`` bits of each other.

    ``prints`` holds each fingerprint once. Within a cell only links that connect something
    new are returned, so a large group of near copies gives as many links as it has members
    rather than all its pairs; no two fingerprints within reach end up unconnected.
    """
    point = _thermometer(F.col("bits"))
    masks = F.array(*[F.lit(m) for m in _cell_masks(distance)])
    cells = prints.select("id", "bits", F.posexplode(masks).alias("_choice", "_mask")).select(
        F.xxhash64("_choice", point.bitwiseAND(F.col("_mask"))).alias("cell"), "id", "bits"
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last cell may go on in the next batch.
            cut = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1]))
            done, rest = rows.iloc[:cut], rows.iloc[cut:]
            if cut:
                yield linked(done)
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy().view(np.uint64)
        return _links_in_cells(rows["cell"].to_numpy(), rows["id"].to_numpy(), bits, distance)

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest doc_id that
    can be reached over links, the document's own included.
    """
    bits = materialize(fingerprints(docs, words))
    distinct = materialize(bits.groupBy("bits").agg(F.min("doc_id").alias("id")))
    groups = connected_components(near_links(distinct.where("id IS NOT NULL"), distance), "a", "b")
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return bits.join(named, "bits").select("doc_id", digits, "component_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller doc_id in
    their group; rows without a doc_id stay."""
    found = near_duplicates(docs, **options)
    extra = materialize(found.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(extra, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
