"""Repair lines in which characters were lost or added, so that fields stand in their places again.

A lost or an added character moves all later fields, which then decode to wrong labels. How
usual each field's text is, at its place and a character or two beside it, tells whether and
where a line was shifted: before some field everything fits as it stands, from there on it fits
beside its place, and the length of the line fits again without the shift.

What is usual is counted over all lines. As these include the damaged ones, it is counted a
second time over the lines as repaired with the first counts. Where shifts begin, and how
often, is learned from the lines too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..household_survey import LAYOUT
from ..operators.label_models import summed
from ..session import new_output_dir
from ..sources.sinks import write_parquet

#: How many characters a line may have gained (or lost, below zero).
SHIFTS = (-2, -1, 1, 2)
#: Share of lines that are expected to be shifted before any is looked at.
EXPECTED = 0.05
#: Texts of a field are remembered if at least one line in so many has them.
_RARE = 100_000
#: Household ids differ from line to line: the first part is known by how it begins, the second
#: by where it has digits.
_ID_1, _ID_2 = LAYOUT["household_id_1"], LAYOUT["household_id_2"]
_MARKS = sorted([(_ID_1.position, 4), *((f.position, f.width) for f in LAYOUT.fields if f is not _ID_1)])
#: What may have happened to a line: nothing, or a shift that begins at a field, by its place.
CHANGES = [(0, 0), *((field, shift) for shift in SHIFTS for field in range(len(_MARKS)))]


@dataclass
class UsualTexts:
    """Log-probabilities of the texts of each field, and of the lengths of lines."""

    fields: list[tuple[pa.Array, np.ndarray]]
    lengths: tuple[pa.Array, np.ndarray]


def _length(line: Column) -> Column:
    return F.length(F.regexp_replace(line, r"\r\z", ""))


def usual_texts(lines: DataFrame, total: int) -> UsualTexts:
    """Count the texts of every field, and the lengths, over all of ``lines``, ``total`` in number."""
    texts = [F.substring("line", *mark) for mark in _MARKS]
    texts = [F.regexp_replace(t, "[0-9]", "9") if m[0] == _ID_2.position else t for t, m in zip(texts, _MARKS)]
    texts.append(_length(F.col("line")).cast("string"))
    found = F.array(*[F.struct(F.lit(i).alias("field"), t.alias("text")) for i, t in enumerate(texts)])
    counts = lines.select(F.inline(found)).groupBy("field", "text").agg(F.count("*").alias("n"))
    total = max(1, total)
    rows = counts.where(F.col("n") * _RARE >= total).toPandas().sort_values(["field", "text"])
    usual = []
    for i in range(len(texts)):
        own = rows[rows["field"] == i]
        # The last number is that of a text not seen, or too rarely.
        shares = np.append(own["n"].to_numpy(np.float64), 0.5) / total
        usual.append((pa.array(own["text"].tolist(), pa.string()), np.log(shares)))
    return UsualTexts(usual[:-1], usual[-1])


def _fit(texts: pa.Array, usual: tuple[pa.Array, np.ndarray]) -> np.ndarray:
    known, logs = usual
    return logs[pc.fill_null(pc.index_in(texts, known), len(known)).to_numpy()]


def _fits_of_fields(lines: pa.Array, usual: UsualTexts, shift: int) -> np.ndarray:
    """Log-likelihood of the text ``shift`` characters beside the place of each field."""
    columns = []
    for (position, width), texts in zip(_MARKS, usual.fields):
        start = position - 1 + shift
        text = pc.utf8_slice_codeunits(lines, max(start, 0), max(start + width, 0))
        if position == _ID_2.position:
            text = pc.replace_substring_regex(text, "[0-9]", "9")
        columns.append(_fit(text, texts))
    return np.column_stack(columns)


def _fits_of_lengths(lines: pa.Array, usual: UsualTexts) -> dict[int, np.ndarray]:
    """Log-likelihood of each line's length without a shift of so many characters."""
    size, of = np.unique(pc.utf8_length(pc.replace_substring_regex(lines, r"\r\z", "")).to_numpy(), return_inverse=True)
    return {shift: _fit(pa.array((size - shift).astype(str), pa.string()), usual.lengths)[of][:, None] for shift in (0, *SHIFTS)}


def _from_here_on(fits: np.ndarray) -> np.ndarray:
    return np.cumsum(fits[..., ::-1], axis=-1)[..., ::-1]


def _fits(lines: pa.Array, usual: UsualTexts) -> np.ndarray:
    """Log-likelihood of each line under every one of ``CHANGES``."""
    length, here = _fits_of_lengths(lines, usual), _fits_of_fields(lines, usual, 0)
    before = np.cumsum(here, axis=1) - here  # of the fields left of each one
    found = [here.sum(axis=1, keepdims=True) + length[0]]
    for shift in SHIFTS:
        found.append(before + _from_here_on(_fits_of_fields(lines, usual, shift)) + length[shift])
    return np.hstack(found)


def likeliest_changes(lines: pa.Array, usual: UsualTexts, share: np.ndarray) -> np.ndarray:
    """The likeliest of ``CHANGES`` for each line.

    Where not even the most usual texts beside all places would make a shift likelier than none,
    as in most lines, these texts needn't be looked at.
    """
    log_share = np.log(share + 1e-300)
    length, here = _fits_of_lengths(lines, usual), _fits_of_fields(lines, usual, 0)
    most = np.cumsum(here, axis=1) - here + _from_here_on(np.array([logs.max() for _, logs in usual.fields]))
    at_most = [most + length[shift] + by_field for shift, by_field in zip(SHIFTS, log_share[1:].reshape(len(SHIFTS), -1))]
    unshifted = here.sum(axis=1) + length[0][:, 0] + log_share[0]
    open_ = np.flatnonzero(np.max(at_most, axis=(0, 2)) > unshifted - 1e-6)
    best = np.zeros(len(lines), np.int64)
    if len(open_):
        best[open_] = (_fits(lines.take(pa.array(open_)), usual) + log_share).argmax(axis=1)
    return best


def _first_prior() -> np.ndarray:
    """Any character may be hit, so the wider the gap before a field, the likelier a shift begins
    there. Characters lost between two fields can be put back, those of a field itself can't."""
    ends = np.array([0] + [position + width - 1 for position, width in _MARKS[:-1]])
    gaps = np.array([position for position, _ in _MARKS]) - ends
    can = [np.where((shift > 0) | (gaps > -shift) | (ends == 0), gaps, 0) for shift in SHIFTS]
    return np.append(1 - EXPECTED, EXPECTED * np.concatenate(can) / np.sum(can))


def usual_changes(lines: DataFrame, usual: UsualTexts) -> np.ndarray:
    """How often each of ``CHANGES`` happened to ``lines``. Where the texts leave open at which
    field a shift begins, the lines that leave no doubt decide."""

    def count(rows: pd.DataFrame) -> np.ndarray:
        fits = _fits(pa.array(rows["line"], pa.string()), usual)
        fits, share = np.exp(fits - fits.max(axis=1, keepdims=True)), _first_prior()
        for _ in range(20):
            parts = fits * share
            parts /= parts.sum(axis=1, keepdims=True)
            share = parts.mean(axis=0)
        return parts.sum(axis=0)

    counts = summed(lines.select("line"), count, len(CHANGES)) + _first_prior()
    return counts / counts.sum()


def put_back(line: str, field: int, shift: int) -> str:
    """``line`` without the characters it gained before a field, or with spaces for those it lost."""
    start = max(0, _MARKS[field][0] - 1 + min(shift, 0)) if field else 0
    return line[:start] + " " * -shift + line[start + max(shift, 0) :]


def repair_with(lines: DataFrame, usual: UsualTexts, share: np.ndarray) -> DataFrame:
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = likeliest_changes(batch["line"], usual, share)
            texts = batch["line"].to_pylist()
            for i in np.flatnonzero(best):
                texts[i] = put_back(texts[i], *CHANGES[best[i]])
            yield pa.RecordBatch.from_pydict({"line_id": batch["line_id"], "line": pa.array(texts, pa.string()), "changed": pa.array(best != 0)})

    return lines.select("line_id", "line").mapInArrow(repair, "line_id long, line string, changed boolean")


def repaired_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, changed) of every distinct line, shifted ones with their fields back in place."""
    spark, stored = lines.sparkSession, new_output_dir(lines.sparkSession, "distinct_lines")
    # Every step below reads all lines, so they are made distinct only once.
    write_parquet(lines.select("line_id", "line").distinct(), stored)
    lines = spark.read.parquet(stored)
    total = lines.count()
    usual = usual_texts(repair_with(lines, usual_texts(lines, total), _first_prior()), total)
    return repair_with(lines, usual, usual_changes(lines, usual))
