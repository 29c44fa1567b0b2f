"""Remove passages that already occurred earlier in the corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller doc_id, or earlier in the same document. All strings are judged on the
texts as they came, and texts are UTF-8 bytes.

Every string of that length (a window) is named by the smallest hash of the ``ANCHOR``-byte
strings in it. Neighbouring windows mostly share that name; together they make a segment, and
a document has about one segment for every 37 bytes. Equal windows have equal names, so:

1. Segments are grouped by name. Of segments that are equal as a whole, all but the first
   are repeats. A name that only one text has is settled, too.
2. Where different texts share a name, as at the ends of a common passage, the segments' bytes
   are fetched, and a suffix sort of the windows in each group finds which of them repeat.
3. The documents are read once more and lose the bytes found.

Only segments are shuffled, not texts. Equal segments of one batch are reduced to the first
of them before they are sent, so a text that is copied very often does not end up in one task.
Names that very many texts share, or texts that loop for long, are split further, by the whole window.

Defined cases: a NULL text is empty; documents shorter than ``LENGTH`` bytes lose nothing;
rows that repeat a doc_id are copies of one document and fare alike; documents without a
doc_id are left whole and do not count as earlier ones; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.joins import small_side
from ..session import materialize
from .suffixes import HashedBytes, mixed, repeated
from .text import in_parts

LENGTH = 100
ANCHOR = 32
#: Windows looked at together; bounds the memory that a long text takes.
_SLICE = 1 << 18
#: Names shared by more segments than this, or whose segments have more windows, are split by window.
_CROWD, _CROWD_WINDOWS = 2_000, 1 << 17
#: Bytes of segments sorted together.
_SORTED_BYTES = 1 << 19

#: Segments are open until compared with others of their name, or known to repeat an earlier
#: one. A looping segment may repeat itself and is always looked at closely.
_OPEN, _REPEAT, _LOOP = 0, 1, 2
_SEGMENT = "name long, whole long, doc long, start long, n long, state int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments_of(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(names, hashes of the whole segments, first windows, numbers of windows, states) of one
    text. A segment loops if its name occurs in it more than once."""
    inner = LENGTH - ANCHOR
    for begin in range(0, len(data) - LENGTH + 1, _SLICE):
        text = HashedBytes(data[begin : begin + _SLICE + LENGTH - 1])
        anchors = mixed(text.all_of(ANCHOR))
        names = _smallest(anchors, inner + 1)
        start = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        n = np.diff(np.append(start, len(names)))
        whole = mixed(text.of(start, n + LENGTH - 1)) + n.astype(np.uint64)
        # Anchors that name a window, in order; two equal ones in a row make a loop.
        naming = np.flatnonzero(anchors == ~_smallest(~np.pad(names, inner), inner + 1))
        twice = np.flatnonzero(anchors[naming[1:]] == anchors[naming[:-1]])
        edges = np.sort(np.clip([naming[twice], naming[twice + 1] - inner], 0, len(names) - 1), axis=0)
        loops = np.zeros(len(start) + 1, np.int64)
        np.add.at(loops, np.searchsorted(start, edges[0], side="right") - 1, 1)
        np.add.at(loops, np.searchsorted(start, edges[1], side="right"), -1)
        yield names[start], whole, start + begin, n, np.where(np.cumsum(loops[:-1]) > 0, _LOOP, _OPEN)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _runs(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc, start, n) sorted by doc and start, with runs that touch or overlap put together."""
    doc, start, n = (rows[c].to_numpy() for c in ("doc", "start", "n"))
    if not len(doc):
        return rows
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + n[:-1])
    end = np.maximum.reduceat(start + n, edges := np.flatnonzero(first))
    return pd.DataFrame({"doc": doc[edges], "start": start[edges], "n": end - start[edges]})


def _join_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        of = np.repeat(np.arange(len(batch)), batch["starts"].str.len())
        joined = {c: np.concatenate([np.zeros(0, np.int64), *batch[c]]) for c in ("starts", "sizes")}
        runs = _runs(pd.DataFrame({"doc": of, "start": joined["starts"], "n": joined["sizes"]}))
        cuts = np.searchsorted(runs["doc"], np.arange(1, len(batch)))
        yield batch.assign(starts=np.split(runs["start"].to_numpy(), cuts), sizes=np.split(runs["n"].to_numpy(), cuts))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_parts(batches, 2048):
        parts: list[tuple[np.ndarray, ...]] = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            for names, whole, start, n, state in segments_of(_bytes(text)):
                parts.append((names.view(np.int64), whole.view(np.int64), np.full(len(n), doc), start, n, state))
        if not parts:
            continue
        found = pd.DataFrame(dict(zip(("name", "whole", "doc", "start", "n", "state"), map(np.concatenate, zip(*parts)))))
        found = found.sort_values(["doc", "start"], kind="stable")
        again = found.duplicated(["name", "whole"])
        yield found[~again]
        # Known repeats need no company: they may go to any task, as whole runs.
        known = _runs(found.loc[again, ["doc", "start", "n"]])
        name = mixed((known["doc"].to_numpy() * 1_000_003 + known["start"].to_numpy()).view(np.uint64))
        yield known.assign(name=name.view(np.int64), whole=0, state=_REPEAT)[found.columns]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by name, whole, doc, start: repeats, and segments still to be compared."""
    columns = ["name", "whole", "doc", "start", "n", "state"]
    last = None  # the last segment that is the first of its kind
    for batch in batches:
        yield batch[batch["state"] == _REPEAT]
        rows = batch[batch["state"] != _REPEAT]
        if last is not None:
            rows = pd.concat([last, rows], ignore_index=True)
        if rows.empty:
            continue
        name, whole = rows["name"].to_numpy(), rows["whole"].to_numpy()
        first = np.ones(len(rows), bool)
        first[1:] = (name[1:] != name[:-1]) | (whole[1:] != whole[:-1])
        yield rows.loc[~first, columns].assign(state=_REPEAT)
        kinds = rows[first]
        name = kinds["name"].to_numpy()
        near = name[1:] == name[:-1]
        shared = np.concatenate(([bool(last is not None and last["shared"].iloc[0])], near))
        shared[:-1] |= near
        shared |= kinds["state"].to_numpy() == _LOOP
        yield kinds.loc[np.append(shared[:-1], False), columns]
        last = kinds.iloc[-1:].assign(shared=shared[-1])
    if last is not None and last["shared"].iloc[0]:
        yield last[columns]


def _fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the segments listed with each document.

    Crowded segments come window by window. Of equal ones among the documents at hand only the
    first is sent; the others are known to repeat it and go without their bytes.
    """
    for batch in in_parts(batches):
        batch = batch.sort_values("doc_id")
        seen: set[int] = set()
        rows: list[tuple] = []
        size = 0
        for doc, text, segment_names, places in zip(batch["doc_id"], batch["text"], batch["names"], batch["places"]):
            data = _bytes(text)
            for place, name in sorted(zip(places.tolist(), segment_names.tolist())):
                start, n, crowded = place >> 21, (place >> 1) & 0xFFFFF, place & 1
                if not crowded:
                    rows.append((name, doc, start, n, data[start : start + n + LENGTH - 1].tobytes()))
                    size += n + LENGTH
                    continue
                hashes = mixed(HashedBytes(data[start : start + n + LENGTH - 1]).all_of(LENGTH)).view(np.int64)
                again = np.array([h in seen or seen.add(h) is not None for h in hashes.tolist()], bool)
                for i in np.flatnonzero(~again).tolist():
                    rows.append((int(hashes[i]), doc, start + i, 1, data[start + i : start + i + LENGTH].tobytes()))
                    size += LENGTH
                edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                rows += [(int(hashes[a] ^ np.int64(doc)), doc, start + a, b - a, None) for a, b in edges.tolist()]
            if size > 4 * _SORTED_BYTES:
                yield pd.DataFrame(rows, columns=["name", "doc", "start", "n", "data"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["name", "doc", "start", "n", "data"])


def _repeats_among(rows: pd.DataFrame) -> pd.DataFrame:
    """The repeated windows in segments sorted by name, doc and start, as (doc, start, n)."""
    known = rows.loc[rows["data"].isna(), ["doc", "start", "n"]]
    rows = rows[rows["data"].notna()]
    if rows.empty:
        return known
    n = rows["n"].to_numpy()
    text = HashedBytes(np.frombuffer(b"".join(rows["data"]), np.uint8))
    begin = np.concatenate(([0], np.cumsum(n + LENGTH - 1)[:-1]))
    of = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    starts = begin[of] + inside
    # Most windows are alone with their hash, and need no sorting. Names are implied by windows.
    hashes = text.of(starts, LENGTH)
    ranked = np.argsort(hashes)
    twin = hashes[ranked[1:]] == hashes[ranked[:-1]]
    several = np.zeros(len(starts), bool)
    several[ranked[1:][twin]] = several[ranked[:-1][twin]] = True
    several = np.flatnonzero(several)
    # Earlier windows first; a name's segments stand together, so this also is the order in it.
    doc, start = rows["doc"].to_numpy()[of[several]], rows["start"].to_numpy()[of[several]] + inside[several]
    several = several[np.lexsort((start, doc))]
    found = np.sort(np.searchsorted(starts, repeated(text, starts[several], LENGTH))) if len(several) else several
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) != 1) | (of[found[1:]] != of[found[:-1]])
    edges = np.flatnonzero(new)
    at = found[edges]
    more = {
        "doc": rows["doc"].to_numpy()[of[at]],
        "start": rows["start"].to_numpy()[of[at]] + inside[at],
        "n": np.diff(np.append(edges, len(found))),
    }
    return pd.concat([known, pd.DataFrame(more)])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort the windows of whole groups, some megabytes at a time."""
    waiting: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        name = batch["name"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])))
        sizes = np.cumsum(batch["n"].to_numpy() + LENGTH)
        done = 0
        for edge in edges:
            follows = edge == 0 and waiting and waiting[-1]["name"].iloc[-1] == name[0]
            if not follows and size + (sizes[edge - 1] if edge else 0) - (sizes[done - 1] if done else 0) >= _SORTED_BYTES:
                yield _repeats_among(pd.concat([*waiting, batch.iloc[done:edge]]))
                waiting, size, done = [], 0, edge
        waiting.append(batch.iloc[done:])
        size += sizes[-1] - (sizes[done - 1] if done else 0) if len(batch) else 0
    if size:
        yield _repeats_among(pd.concat(waiting))


def _crowded(segments: DataFrame) -> DataFrame:
    """Names that are split by window. A few looping segments can have more windows than
    thousands of others, so both are counted."""
    sizes = segments.groupBy("name").agg(F.count("*").alias("segments"), F.sum("n").alias("windows"))
    return sizes.where(f"segments > {_CROWD} OR windows > {_CROWD_WINDOWS}")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, starts, sizes): for each document that repeats anything, its runs of windows that
    also start earlier. A run of n windows covers n + LENGTH - 1 bytes."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    segments = texts.mapInPandas(_cut, _SEGMENT).repartition("name")
    settled = materialize(segments.sortWithinPartitions("name", "whole", "doc", "start").mapInPandas(_settle, _SEGMENT))
    open_ = settled.where(F.col("state") != _REPEAT)
    crowds = small_side(_crowded(open_).select("name", F.lit(True).alias("crowd")))
    place = F.expr("(start << 21) | (n << 1) | int(crowd IS NOT NULL)")  # one number, to keep the lists short
    wanted = open_.join(crowds, "name", "left").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("name", place.alias("place"))).alias("_w"))
    wanted = wanted.select("doc_id", F.col("_w.name").alias("names"), F.col("_w.place").alias("places"))
    fetched = texts.join(small_side(wanted), "doc_id").mapInPandas(_fetch, "name long, doc long, start long, n long, data binary")
    dealt = fetched.repartition("name").sortWithinPartitions("name", "doc", "start")
    compared = dealt.mapInPandas(_compare, "doc long, start long, n long")
    both = settled.where(F.col("state") == _REPEAT).select("doc", "start", "n").union(compared)
    spans = both.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("_s"))
    spans = spans.select(F.col("doc").alias("doc_id"), F.col("_s.start").alias("starts"), F.col("_s.n").alias("sizes"))
    return spans.mapInPandas(_join_runs, "doc_id long, starts array<long>, sizes array<long>")


def removed_bytes(size: int, starts: np.ndarray | None, sizes: np.ndarray | None) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes its runs of repeated windows cover."""
    edges = np.zeros(size + 1, np.int64)
    if starts is not None:
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + sizes + LENGTH - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _with_removed(docs: DataFrame, work: Callable, schema: StructType | str) -> DataFrame:
    """``work`` gets the columns of ``docs``, then each document's runs: starts and sizes.

    Its batches are in Arrow's form, so that columns that only pass through keep their exact values.
    """
    spans = small_side(repeated_spans(docs).toDF("doc_id", "_starts", "_sizes"))
    return docs.join(spans, "doc_id", "left").mapInArrow(work, schema)


def _runs_of(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray | None, np.ndarray | None]]:
    """(text, starts, sizes) of each row."""
    return zip(batch["text"].to_pylist(), batch.column(-2).to_pandas(), batch.column(-1).to_pandas())


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 (of the bytes that are left)."""
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text, starts, sizes in _runs_of(batch):
                data = _bytes(text)
                gone = removed_bytes(len(data), starts, sizes)
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], names=["doc_id", *columns])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_removed(rows, report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def kept_text(text: str, starts: np.ndarray, sizes: np.ndarray) -> str:
    """``text`` without its repeated passages; a character goes only if all its bytes do."""
    data = _bytes(text)
    gone = removed_bytes(len(data), starts, sizes)
    if gone.any():
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, characters), np.diff(np.append(characters, len(data))))
    return data[~gone].tobytes().decode("utf-8", "surrogatepass")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; documents that consist of nothing
    else are left out."""
    names = ["doc_id", *(c for c in docs.columns if c != "doc_id")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [t if starts is None else kept_text(t, starts, sizes) for t, starts, sizes in _runs_of(batch)]
            kept = [bool(t) or not repeats for t, repeats in zip(texts, batch.column(-1).is_valid().to_pylist())]
            whole = batch.select(range(len(names)))
            at = names.index("text")
            yield whole.set_column(at, "text", pa.array(texts, whole.column(at).type)).filter(pa.array(kept))

    schema = StructType([docs.schema[c] for c in names])
    return _with_removed(docs.select(*[f"`{c}`" for c in names]), cut, schema).select(*[f"`{c}`" for c in docs.columns])
