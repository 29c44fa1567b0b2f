"""Group embeddings that point nearly the same way.

Vectors whose cosine reaches a threshold are linked, and linked vectors form groups. All
vectors are compared, but most pairs are settled early:

* equal vectors are compared once and counted as often as they occur;
* vectors are turned so that their principal components come first, and dealt into tiles in
  order of the first one. Linked vectors lie close together there, so tiles further apart than
  the threshold allows never meet;
* within a pair of tiles the leading components are multiplied first. The rest of a product is
  at most the product of the lengths that remain, so the comparison stops where even that
  cannot reach the threshold. What is left is decided by the cosine of the whole vectors.

A task gets two tiles of bounded size. A dense group of near copies is spread over several
tiles; a task returns one row per linked vector, never all pairs. Where vectors share no
direction at all, all tiles meet, and the work grows with the square of their number.

Defined cases: vectors that are NULL, zero, of another length than most, or hold a component
that is NULL or not finite link with nothing; so do rows without an id, whose group is NULL;
repeated rows are vectors of their own; an empty table gives an empty result; columns other than
vec_id and embedding are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import materialize
from .components import connected_components
from .simhash import smallest_members
from .vectors import common_length, is_finite, matrix

#: Linked vectors have at least this cosine.
MIN_COSINE = 0.95
#: Components in one tile; and vectors of it, and pairs, that are compared at a time.
TILE_VALUES, _BLOCK, _PAIRS = 1 << 20, 512, 1 << 15
#: Places are spread by so much, so that any number of vectors with equal ones can be dealt out.
_SPREAD = 1e-3
#: What rounding may take from a bound.
_SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def principal_axes(vectors: DataFrame, length: int) -> np.ndarray:
    """Axes as columns, those along which the unit vectors spread most first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            unit = _unit(matrix(pa.table(batch), "embedding", np.float64))
            total += unit.T @ unit
        yield pa.RecordBatch.from_pydict({"cell": np.arange(length * length), "value": total.ravel()})

    cells = vectors.select("embedding").mapInArrow(moments, "cell long, value double")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    _, axes = np.linalg.eigh(found["value"].to_numpy().reshape(length, length))
    return axes[:, ::-1]


def _near_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may reach ``min_cosine``, from unit vectors with leading components first."""
    length = left.shape[1]
    steps = [*range(0, length, max(1, length // 4)), length]
    i = j = None
    for start, stop in zip(steps, steps[1:]):
        a, b = left[:, start:stop], right[:, start:stop]
        rest_a, rest_b = (np.sqrt(np.einsum("ij,ij->i", v[:, stop:], v[:, stop:])) for v in (left, right))
        if i is None:
            dots = a @ b.T
            i, j = np.nonzero(dots + np.outer(rest_a, rest_b) >= min_cosine - _SLACK)
            dots = dots[i, j]
        else:
            dots = dots + np.concatenate([np.einsum("ij,ij->i", a[i[s : s + _PAIRS]], b[j[s : s + _PAIRS]]) for s in range(0, len(i), _PAIRS)])
            can = dots + rest_a[i] * rest_b[j] >= min_cosine - _SLACK
            i, j, dots = i[can], j[can], dots[can]
        if not len(i):
            break
    return i, j


def _linked(tiles: pa.Table, axes: np.ndarray, min_cosine: float) -> pa.Table:
    """(id, links, root) of each vector that is linked within a pair of tiles (or one tile)."""
    tiles = tiles.sort_by("place")
    ids, copies, second = (tiles[c].to_numpy(zero_copy_only=False) for c in ("id", "copies", "second"))
    unit = _unit(matrix(tiles, "embedding", np.float64))
    turned, place, reach = unit @ axes, tiles["place"].to_numpy(), _reach(min_cosine)
    sides = [np.flatnonzero(~second), np.flatnonzero(second)]
    within = not len(sides[1]) and tiles["first_tile"][0] == tiles["second_tile"][0]
    if within:
        sides[1] = sides[0]
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a in range(0, len(sides[0]), _BLOCK):
        rows = sides[0][a : a + _BLOCK]
        for b in range(a if within else 0, len(sides[1]), _BLOCK):
            others = sides[1][b : b + _BLOCK]
            if place[others[0]] - place[rows[-1]] > reach or place[rows[0]] - place[others[-1]] > reach:
                continue
            i, j = _near_pairs(turned[rows], turned[others], min_cosine)
            i, j = rows[i], others[j]
            if within and a == b:
                i, j = i[i < j], j[i < j]
            for s in range(0, len(i), _PAIRS):
                x, y = i[s : s + _PAIRS], j[s : s + _PAIRS]
                sure = np.einsum("ij,ij->i", unit[x], unit[y]) >= min_cosine
                x, y = x[sure], y[sure]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                if len(x):
                    every = np.arange(len(ids))
                    root = smallest_members(len(ids), np.concatenate([every, x]), np.concatenate([root, y]))
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def _reach(min_cosine: float) -> float:
    """How far apart the places of two linked vectors may be."""
    return math.sqrt(2 - 2 * min_cosine) + _SPREAD + _SLACK


def near_links(vectors: DataFrame, length: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id, links, root) for distinct vectors (id, copies, embedding): how many rows each is linked
    with in a pair of tiles, and one vector that it is connected with there."""
    axes = principal_axes(vectors, length)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spread = (batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / 2**53
                place = _unit(matrix(pa.table(batch), "embedding", np.float64)) @ axes[:, 0] + _SPREAD * spread
                yield batch.append_column("place", pa.array(place))

    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select("id", "copies", "embedding")
    placed = materialize(rows.mapInArrow(put, f"id long, copies long, embedding {kind}, place double"))
    tiles = math.ceil(placed.count() * length / TILE_VALUES)
    cuts = placed.approxQuantile("place", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    cuts, reach = np.array(sorted(set(cuts))), _reach(min_cosine)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once per tile that it may have links in; the lower tile comes first."""
        for batch in batches:
            place = batch["place"].to_numpy()
            own, low, high = (np.searchsorted(cuts, place + d, side="right") for d in (0, -reach, reach))
            for shift in range(-len(cuts), len(cuts) + 1):
                other = own + shift
                rows = np.flatnonzero((low <= other) & (other <= high))
                if len(rows):
                    own_tile, other_tile = own[rows], other[rows]
                    part = pa.table(batch.take(pa.array(rows)))
                    part = part.append_column("first_tile", pa.array(np.minimum(own_tile, other_tile)))
                    part = part.append_column("second_tile", pa.array(np.maximum(own_tile, other_tile)))
                    yield from part.append_column("second", pa.array(own_tile > other_tile)).to_batches()

    dealt = placed.mapInArrow(
        deal, f"id long, copies long, embedding {kind}, place double, first_tile long, second_tile long, second boolean"
    )
    compare = lambda tiles: _linked(tiles, axes, min_cosine)
    return dealt.groupBy("first_tile", "second_tile").applyInArrow(compare, "id long, links long, root long")


def near_vectors(vectors: DataFrame, *, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other rows linked directly; ``component_id`` is the smallest vec_id
    that links lead to, the row's own included; ``kept`` marks the one row of each group to keep.
    """
    some = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.when(some, F.col("embedding")).alias("embedding"))
    known = rows.where("embedding IS NOT NULL").groupBy("embedding")
    distinct = materialize(known.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    length = common_length(distinct, "embedding")
    distinct = distinct.where(F.size("embedding") == length)
    links = materialize(near_links(distinct, length, min_cosine)) if length else None
    if links is None:
        groups = distinct.select("embedding", F.lit(0).alias("links"), F.col("id").alias("component"))
    else:
        totals = links.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(links, "id", "root").withColumnRenamed("node", "id")
        groups = distinct.join(totals, "id", "left").join(components, "id", "left").where("copies > 1 OR links > 0")
        total = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        groups = groups.select("embedding", total.alias("links"), F.coalesce("component", "id").alias("component"))
    return rows.join(small_side(groups), "embedding", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
