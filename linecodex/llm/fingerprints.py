"""Fingerprint documents so that two versions can be compared without their texts.

A document is cut into passages at line ends and sentence ends, long sentences into pieces, so
an edit changes only the passages that it touches. Each passage has a
64-bit digest (repeats of a passage get digests of their own), and the digests go into an
invertible Bloom lookup sketch: every digest is added to one cell in each of three parts of a
table, and a cell holds the number, the sum and the check sum of its digests. Subtracting one
sketch from another cancels all passages that both have. Cells left with a single digest give
it away; taking it out frees further cells, until the differing digests are all recovered.

A table recovers about 0.8 times as many digests as it has cells. If that fails, both
sketches are built anew, twice as large, until it succeeds. The likeness of two documents is
the share of passages that they have in common (Jaccard).

Defined cases: a NULL text is empty; an empty text has no passages and an all-zero sketch; two
empty texts are alike (1.0); equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of the sketch that serves as a document's fingerprint.
CELLS = 24
_PARTS = 3
_PASSAGE = re.compile(rb"[^\n.!?|]{1,80}[\n.!?|]*|[\n.!?|]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_SHIFT = np.uint64(32)
_MINUS = np.uint64((1 << 64) - 1)
#: Rows handled together in a task.
_ROWS = 256


def passage_digests(text: str | None) -> np.ndarray:
    """The sorted, distinct 64-bit digests of a text's passages."""
    passages = _PASSAGE.findall((text or "").encode("utf-8", "surrogatepass"))
    found = np.array([xxhash.xxh64_intdigest(p) for p in passages], np.uint64)
    found.sort()
    if len(found) > 1:
        # The n-th repeat of a passage counts as a passage of its own.
        first = np.concatenate(([True], found[1:] != found[:-1]))
        repeat = np.arange(len(found)) - np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))
        found = np.sort(found + repeat.astype(np.uint64) * _MIX[3])
    return found


def _mixed(digests: np.ndarray, k: int) -> np.ndarray:
    found = (digests ^ (digests >> _SHIFT)) * _MIX[k]
    return found ^ (found >> _SHIFT)


class Sketches:
    """The sketches of many documents, or the differences of many pairs, side by side.

    ``cells`` holds the size of each; all are filled and peeled together.
    """

    def __init__(self, cells: np.ndarray):
        self.part = (cells // _PARTS).astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(cells)))
        self.owner = np.repeat(np.arange(len(cells)), cells)
        # Numbers, sums and check sums of the digests in each cell, modulo 2**64.
        self.table = np.zeros((3, self.start[-1]), np.uint64)

    def add(self, of: np.ndarray, digests: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Add digests ``times`` over (2**64 - 1 takes one out); returns the cells touched."""
        part = self.part[of]
        at = np.concatenate([_mixed(digests, k) % part + np.uint64(k) * part for k in range(_PARTS)])
        at = at.astype(np.int64) + np.tile(self.start[of], _PARTS)
        np.add.at(self.table[0], at, np.tile(times, _PARTS))
        np.add.at(self.table[1], at, np.tile(digests * times, _PARTS))
        np.add.at(self.table[2], at, np.tile(_mixed(digests, 3) * times, _PARTS))
        return at

    def peel(self) -> np.ndarray:
        """How many digests differ in each pair; -1 where they could not all be recovered."""
        found = np.zeros(len(self.part), np.int64)
        at = np.arange(self.table.shape[1])
        while len(at):
            times = self.table[0, at]
            digests = self.table[1, at] * times  # times -1 for a digest of the second document
            single = ((times == 1) | (times == _MINUS)) & (_mixed(digests, 3) * times == self.table[2, at])
            of, digests, times = self.owner[at[single]], digests[single], times[single]
            # A digest may stand alone in several of its cells.
            order = np.lexsort((digests, of))
            of, digests, times = of[order], digests[order], times[order]
            new = np.ones(len(of), bool)
            new[1:] = (of[1:] != of[:-1]) | (digests[1:] != digests[:-1])
            of, digests, times = of[new], digests[new], times[new]
            found += np.bincount(of, minlength=len(found))
            at = np.unique(self.add(of, digests, times * _MINUS))
        left = np.unique(self.owner[self.table.any(axis=0)])
        found[left] = -1
        return found


def _joined(lists: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(d) for d in lists]
    return np.repeat(np.arange(len(lists)), sizes), np.concatenate([np.zeros(0, np.uint64), *lists])


def likeness(a: Sequence[np.ndarray], b: Sequence[np.ndarray]) -> np.ndarray:
    """Share of common passages of each pair of documents, given their digests."""
    total = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64)
    found = np.ones(len(total))
    cells = np.full(len(total), CELLS)
    todo = np.flatnonzero(total)
    while len(todo):
        difference = Sketches(cells[todo])
        for side, sign in ((a, np.uint64(1)), (b, _MINUS)):
            of, digests = _joined([side[i] for i in todo])
            difference.add(of, digests, np.full(len(of), sign))
        differing = difference.peel()
        done = differing >= 0
        solved = total[todo[done]]
        found[todo[done]] = (solved - differing[done]) / (solved + differing[done])
        todo = todo[~done]
        # Twice as large, or large enough for documents that share half of their passages.
        cells[todo] = np.maximum(2 * cells[todo], total[todo] * 3 // 4) // _PARTS * _PARTS
    return found


def sketch_texts(digests: Sequence[np.ndarray]) -> list[str]:
    """The fingerprint of each document: its sketch of ``CELLS`` cells as text."""
    sketches = Sketches(np.full(len(digests), CELLS))
    of, joined = _joined(digests)
    sketches.add(of, joined, np.ones(len(of), np.uint64))
    cells = sketches.table.reshape(3, len(digests), CELLS).transpose(1, 0, 2).astype("<u8")
    return [base64.b64encode(c.tobytes()).decode() for c in cells]


def compare_versions(rows: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """Replace the text columns of ``rows`` by fingerprints and likenesses.

    For the column ``text`` there is ``<text>_fingerprint``; for each of ``others`` its
    fingerprint and ``<other>_likeness`` to ``text``, from 0 to 1. All other columns stay.
    """
    texts = [text, *others]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.iloc[start : start + _ROWS]
                digests = {c: [passage_digests(t) for t in part[c]] for c in texts}
                found = part.drop(columns=texts)
                for c in texts:
                    found[f"{c}_fingerprint"] = sketch_texts(digests[c])
                for c in others:
                    found[f"{c}_likeness"] = likeness(digests[text], digests[c])
                yield found

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in texts]
    made = [f"`{c}_fingerprint` string" for c in texts] + [f"`{c}_likeness` double" for c in others]
    strings = {c: F.col(c).cast("string") for c in texts}
    return rows.withColumns(strings).mapInPandas(compare, ", ".join(kept + made))
