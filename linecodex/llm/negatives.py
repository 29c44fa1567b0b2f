"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Components are rounded down to whole numbers, so all scores (inner products) are exact. An
anchor's positives are the rows of its own label with the highest scores. For each positive, the
negatives are the rows of other labels with the highest scores within a window below the
positive's score, so that rows too close to be wrong and rows too far to teach anything are
passed over.

All anchors are compared with all rows, tile by tile: anchors and rows are dealt into blocks by
a hash of their ids, and one task gets one block of each. Tiles are multiplied by Strassen's
algorithm, and each anchor keeps a bounded list of its best rows, which can be merged with those
of other tiles. A label held by a third of all rows is spread over all tiles, and only a few
rows per anchor and tile leave a task. The first pass finds the positives, the second one the
negatives in the windows that these open.

Defined cases: rows without id or label, with a NULL vector, or with a component that is NULL or
not finite take no part; nor do rows whose vector has another length than most, or a component
beyond ``LARGEST``, whose scores might not fit a long; rows that are repeated count once; equal
scores are ordered by the smaller vec_id; an anchor without positives has no row; an empty table
gives an empty result; columns other than vec_id, label and embedding are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import common_length, is_finite, matrix

#: Largest component, after scaling, that keeps every comparison of scores within a long.
LARGEST = 1 << 22
#: Anchors and rows in one tile, and rows of it that are multiplied at a time.
ANCHORS, ROWS, SLICE = 2048, 16384, 2048
#: Tiles with a side no longer than this are multiplied directly.
_LEAF = 32
_NONE = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``; in floating point, which is far faster, where no sum can exceed 53 bits."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by Strassen's seven half-sized products.

    Odd sides are padded with zeros, which the result leaves out again.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= _LEAF:
        return _product(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


class Best:
    """For each anchor the ``size`` rows with the highest scores so far, best first.

    Rows come in rising order of id, so the first of equal scores is the one to keep.
    """

    def __init__(self, anchors: int, size: int):
        self.scores = np.full((anchors, size), _NONE)
        self.ids = np.zeros((anchors, size), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        size, every = self.scores.shape[1], np.arange(len(scores))
        scores = np.hstack([self.scores, np.where(allowed, scores, _NONE)])
        held = self.ids.copy()
        for i in range(size):
            at = scores.argmax(axis=1)
            self.scores[:, i] = scores[every, at]
            self.ids[:, i] = np.where(at < size, held[every, np.minimum(at, size - 1)], ids[np.maximum(at - size, 0)])
            scores[every, at] = _NONE

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor's place, row id, score) of all rows kept."""
        anchor, place = np.nonzero(self.scores != _NONE)
        return anchor, self.ids[anchor, place], self.scores[anchor, place]


def _slices(anchors: pa.Table, rows: pa.Table):
    """(scores, ids, labels) of some rows at a time, in order of id."""
    left, rows = matrix(anchors, "numbers", np.int64), rows.sort_by("vec_id")
    for start in range(0, len(rows), SLICE):
        part = rows.slice(start, SLICE)
        scores = strassen(left, matrix(part, "numbers", np.int64).T)
        yield scores, part["vec_id"].to_numpy(), part["label"].to_numpy()


def _first(found: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Merge the best rows of all tiles: the ``limit`` highest scores per ``keys``, with ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` tells anchors by vec_id and label. Components are multiplied by ``scale`` and
    rounded down. A negative's score lies between the two percentages in ``window`` of the
    positive's score.
    """
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = is_finite(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding")).where("embedding IS NOT NULL")
    rows = rows.select("vec_id", "label", numbers.alias("numbers")).where(F.forall("numbers", lambda x: F.abs(x) <= LARGEST))
    rows = materialize(rows.distinct())
    length = common_length(rows, "numbers")
    rows = rows.where(F.size("numbers") == length)
    anchors = rows.where(is_anchor)

    n_rows, n_anchors = (max(1, math.ceil(t.count() / size)) for t, size in ((rows, ROWS), (anchors, ANCHORS)))
    place = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    dealt_rows = rows.select("*", place(n_rows).alias("row_block"), every(n_anchors).alias("anchor_block"))
    tile = ["row_block", "anchor_block"]

    def against_all(some: DataFrame, work, schema: str) -> DataFrame:
        dealt = some.select("*", every(n_rows).alias("row_block"), place(n_anchors).alias("anchor_block"))
        dealt = dealt.toDF(*dealt.columns)  # columns of their own, not those of the rows
        return dealt.groupBy(*tile).cogroup(dealt_rows.groupBy(*tile)).applyInArrow(work, schema)

    def find_positives(some: pa.Table, others: pa.Table) -> pa.Table:
        ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        best = Best(len(some), positives)
        for scores, row_ids, row_labels in _slices(some, others) if len(some) else ():
            best.add(scores, row_ids, (labels[:, None] == row_labels) & (ids[:, None] != row_ids))
        anchor, found, score = best.found()
        return pa.table({"vec_id": ids[anchor], "id": found, "score": score})

    def find_negatives(some: pa.Table, others: pa.Table) -> pa.Table:
        ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        # Anchors with fewer positives than others are padded with windows that hold nothing.
        known = [[p["score"] for p in row] for row in some["positives"].to_pylist()]
        names = [[p["id"] for p in row] for row in some["positives"].to_pylist()]
        best = [Best(len(some), negatives) for _ in range(positives)]
        for scores, row_ids, row_labels in _slices(some, others) if len(some) else ():
            differs, hundredfold = labels[:, None] != row_labels, 100 * scores
            for i, kept in enumerate(best):
                low, high = (np.array([[share * k[i]] if i < len(k) else [none] for k in known]) for share, none in zip(window, (1, 0)))
                kept.add(scores, row_ids, differs & (hundredfold >= low) & (hundredfold <= high))
        parts = []
        for i, kept in enumerate(best):
            anchor, found, score = kept.found()
            positive = {"positive_id": [names[a][i] for a in anchor], "positive_score": [known[a][i] for a in anchor]}
            parts.append(pa.table({"vec_id": ids[anchor], "id": found, "score": score} | {c: pa.array(v, pa.int64()) for c, v in positive.items()}))
        return pa.concat_tables(parts)

    near = materialize(_first(against_all(anchors, find_positives, "vec_id long, id long, score long"), ["vec_id"], positives))
    lists = near.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    found = against_all(
        anchors.join(lists, "vec_id"), find_negatives, "vec_id long, id long, score long, positive_id long, positive_score long"
    )
    return _first(found, ["vec_id", "positive_id"], negatives).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        F.col("rank").cast("int"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
