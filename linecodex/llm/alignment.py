"""Compare how two tokenizers cut the same texts.

One tokenizer is a byte-level BPE, the other a sentence-piece model with byte fallback. Both
cut a text, with a space put before it, into tokens that spell the same bytes. Where a token of
each ends at the same byte, the text is cut into groups; tokens of one group are linked. How
many documents link a pair of tokens tells which tokens stand for each other.

The work on one part of the texts is done on Arrow tables: token lists are flattened and keep
the number of their text, running sums of token lengths within each text give the bytes where
tokens end, a hash join on (text, end) finds the common ends, and another joins the tokens of
each group. Pairs are counted per part by grouping; Spark adds up the counts.

Tokens never reach from a word into the space behind it, so each distinct word of a part is
tokenized once. What was found is written to the shared folder, as both the counts and the
report need it. For the report, the most frequent pairs go to every task,
``FREQUENT_PAIRS`` at most; links of all other pairs are joined with their counts by shuffle.
No such pair is frequent, so none lands in one task more often than the frequent ones.

Defined cases: a NULL or empty text, and one that either tokenizer does not give back byte for
byte, has no tokens: its numbers are 0 and its digest is empty; strings that look like special
tokens are plain text; repeated rows count as documents of their own; an empty table gives an
empty result; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from ..session import new_output_dir
from .text import in_parts

#: Pairs of tokens whose counts are sent to every task (17 bytes each).
FREQUENT_PAIRS = 1 << 20
#: Texts cut at a time.
_ROWS = 512
#: Distinct words encoded as one text.
_RUN = 1000
#: Where byte-level tokenizers cut a text before they merge bytes.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SEPARATORS = (",", "|", ";")
_FOUND = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers by content, so that tasks need no file: JSON text and model bytes."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_file: str, pieces_file: str) -> TokenizerPair:
        with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
            return cls(a.read(), b.read())


class _Cutter:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, pair: TokenizerPair):
        model = json.loads(pair.byte_level)["model"]
        self.b = SentencePieceProcessor(model_proto=pair.pieces)
        # Byte-level entries write each byte as a character: itself if it can be seen, else one from U+0100 on.
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        unseen = [b for b in range(256) if b not in seen]
        byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}
        entries = {i: bytes(byte[c] for c in entry) for entry, i in model["vocab"].items()}
        self.a_bytes = pa.array([entries.get(i, b"") for i in range(max(entries) + 1)], pa.binary())
        # Entries are numbered in the order of their merges, which is all that encoding needs.
        ranks = {v: i for i, v in entries.items()}
        self.a = Encoding("byte_level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b_bytes = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.binary())
        # A token's number and what may follow it, for the text that lists all groups.
        numbers = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.written = pa.array([f"{i}{s}" for s in _SEPARATORS for i in numbers])
        # Neither kind of token goes on from a word into the space behind it, unless a piece says so.
        crossing = any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(self.b.get_piece_size()))
        self.words = re.compile(r"(?!)" if crossing else r"(?<=\S)(?= +\S)")

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        return [self.a.encode_ordinary(t) for t in texts]

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        return self.b.encode([t[1:] for t in texts], num_threads=1)  # it adds the space itself

    def cut(self, texts: list[str | None]) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Which texts have tokens, and the token numbers of those by either tokenizer."""
        words = pa.array([self.words.split(f" {t or ''}") for t in texts], pa.list_(pa.string()))
        distinct = words.values.dictionary_encode()
        a, b = (
            _of_texts(words, _word_tokens(distinct.dictionary, *tokenizer).take(distinct.indices))
            for tokenizer in ((self._encode_a, self.a_bytes), (self._encode_b, self.b_bytes))
        )
        whole = pa.array([f" {t or ''}".encode() for t in texts], pa.binary())
        same = pc.and_(pc.equal(_spelled(a, self.a_bytes), whole), pc.equal(_spelled(b, self.b_bytes), whole))
        same = pc.and_(same, pc.greater(pc.binary_length(whole), 1))
        return same.to_numpy(zero_copy_only=False), a.filter(same), b.filter(same)


def _of_texts(words: pa.ListArray, tokens: pa.ListArray) -> pa.ListArray:
    """The tokens of each text, put together from those of its words."""
    return pa.ListArray.from_arrays(tokens.offsets.take(words.offsets), tokens.values)


def _word_tokens(words: pa.Array, encode: Callable[[list[str]], list[list[int]]], as_bytes: pa.Array) -> pa.ListArray:
    """The tokens of each distinct word, with the space before it.

    Words are strung together and encoded many at a time, then cut apart where their bytes end.
    Words that end in white space, which could run on into the next, and runs that are not given
    back byte for byte are encoded one by one.
    """
    numbers = pa.list_(pa.int64())
    written = words.to_pylist()
    open_end = np.array([w[-1:].isspace() for w in written], bool)
    runs = np.array_split(np.flatnonzero(~open_end), np.arange(_RUN, np.count_nonzero(~open_end), _RUN))
    texts = ["".join([written[i] for i in run]) for run in runs]
    tokens = pa.array(encode(texts), numbers)
    whole = pc.equal(_spelled(tokens, as_bytes), pa.array([t.encode() for t in texts], pa.binary())).to_pylist()
    single = np.concatenate([np.flatnonzero(open_end), *(run for run, same in zip(runs, whole) if not same)])
    together = np.concatenate([np.arange(0), *(run for run, same in zip(runs, whole) if same)])
    ids = pc.list_flatten(tokens.filter(pa.array(whole, pa.bool_())))
    ends = np.cumsum(pc.binary_length(as_bytes).take(ids).to_numpy())
    word_ends = np.cumsum(pc.binary_length(words.take(pa.array(together))).to_numpy())
    starts = np.append(0, np.searchsorted(ends, word_ends, side="right")).astype(np.int32)
    others = pa.array(encode([written[i] for i in single]), numbers)
    found = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(starts), ids), others])
    return found.take(pa.array(np.argsort(np.concatenate([together, single]))))


@lru_cache(maxsize=1)
def _cutter(pair: TokenizerPair) -> _Cutter:
    """Loaded once per Python process, whatever the number of its tasks."""
    return _Cutter(pair)


def _spelled(tokens: pa.ListArray, as_bytes: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, as_bytes.take(tokens.values)), b"")


def _token_table(tokens: pa.ListArray, as_bytes: pa.Array, name: str) -> pa.Table:
    """One row per token: its text with the byte where it ends there, its number and its place."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    ends = pc.cumulative_sum(pc.binary_length(as_bytes).cast(pa.int64()).take(ids))
    # The sum goes on from text to text; take off what it was before each text's first token.
    before = pa.concat_arrays([pa.array([0], pa.int64()), ends]).take(tokens.offsets.slice(0, len(tokens)))
    end = pc.subtract(ends, before.take(text))
    key = pc.bit_wise_or(pc.shift_left(text.cast(pa.int64()), 40), end)
    return pa.table({"text_end": key, "text": text, name: ids, f"{name}_place": pa.array(np.arange(len(ids)))})


def _grouped(tokens: pa.Table, common: pa.Table, name: str) -> pa.Table:
    """``tokens`` with the number of each one's group, counted over all texts."""
    last = np.zeros(len(tokens), np.int64)
    last[common[f"{name}_place"].to_numpy()] = 1
    return tokens.select(["text", name]).append_column("group", pa.array(np.cumsum(last) - last))


def _listed(a: pa.Table, b: pa.Table, texts: int, written: pa.Array) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    side = np.repeat([0, 1], [len(a), len(b)])
    group = np.concatenate([a["group"].to_numpy(), b["group"].to_numpy()])
    order = np.argsort(2 * group + side, kind="stable")
    part = (2 * group + side)[order]
    ends = np.append(part[1:] != part[:-1], True)
    separator = np.where(ends, 1 + side[order], 0)
    number = np.concatenate([a["a"].to_numpy(), b["b"].to_numpy()])[order]
    text = np.concatenate([a["text"].to_numpy(), b["text"].to_numpy()])[order]
    pieces = written.take(pa.array(separator * (len(written) // len(_SEPARATORS)) + number))
    starts = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
    lines = pc.binary_join(pa.ListArray.from_arrays(starts, pieces), "")
    return [hashlib.sha256(line.as_buffer()[:-1]).hexdigest() for line in lines]


def _aligned(texts: list[str | None], cutter: _Cutter) -> dict[str, pa.Array]:
    """The columns of ``_FOUND`` that follow from the texts."""
    has, a_tokens, b_tokens = cutter.cut(texts)
    n = len(a_tokens)
    a, b = _token_table(a_tokens, cutter.a_bytes, "a"), _token_table(b_tokens, cutter.b_bytes, "b")
    common = a.select(["text_end", "text", "a_place"]).join(b.select(["text_end", "b_place"]), "text_end", join_type="inner", use_threads=False)
    a, b = _grouped(a, common, "a"), _grouped(b, common, "b")
    links = a.join(b.select(["group", "b"]), "group", join_type="inner", use_threads=False)
    pair = pc.add(pc.multiply(links["a"], len(cutter.b_bytes)), links["b"])
    links = pa.table({"text": links["text"], "pair": pair})
    pairs = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
    pairs = pairs.sort_by([("text", "ascending"), ("pair", "ascending")])

    def per_text(table: pa.Table) -> np.ndarray:
        return np.bincount(table["text"].to_numpy(), minlength=n)

    def spread(values: np.ndarray) -> np.ndarray:
        full = np.zeros(len(texts), np.int64)
        full[has] = values
        return full

    digests = np.full(len(texts), "", object)
    digests[has] = _listed(a, b, n, cutter.written)
    starts = pa.array(np.append(0, np.cumsum(spread(per_text(pairs)))).astype(np.int32))
    return {
        "n_a": pa.array(spread(per_text(a))),
        "n_b": pa.array(spread(per_text(b))),
        "n_groups": pa.array(spread(per_text(common))),
        "n_links": pa.array(spread(per_text(links))),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(starts, pairs["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(starts, pairs["count_all"].combine_chunks().cast(pa.int32())),
    }


def cut_texts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Per document its numbers of tokens, groups and links, a digest of its groups, and its
    distinct ``pairs`` of linked tokens (number of the first, times the size of the second
    vocabulary, plus number of the second) with how many ``times`` each is linked."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _cutter(tokenizers)
        for batch in in_parts(batches, _ROWS):
            columns = {"row": batch["row"], "doc_id": batch["doc_id"]} | _aligned(batch["text"].to_pylist(), cutter)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, _FOUND)


def pair_counts(found: DataFrame, second_size: int) -> DataFrame:
    """(pair, count, best): in how many documents each pair is linked, and whether no other
    pair of its first token is linked in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
            yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).to_batches()

    counts = found.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("count"))
    # A token has at most as many pairs as the second vocabulary has tokens.
    most = F.max("count").over(Window.partitionBy(F.expr(f"pair div {second_size}")))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def _frequent(counts: DataFrame, limit: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A count, and all pairs with more than that count: ``limit`` at most, sorted by pair."""
    total, floor = counts.count(), 0
    if total > limit:
        # Few counts are large, so a table of counts is far smaller than that of pairs.
        sizes = counts.groupBy("count").agg(F.count("*").alias("pairs"))
        above = F.sum("pairs").over(Window.orderBy(F.desc("count")))
        floor = sizes.withColumn("above", above).where(F.col("above") > limit).agg(F.max("count")).first()[0]
    table = counts.where(F.col("count") > floor).toArrow().sort_by("pair")
    return floor, table["pair"].to_numpy(), table["count"].to_numpy(), table["best"].to_numpy()


def compare_tokenizers(docs: DataFrame, tokenizers: TokenizerPair, *, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``count_sum`` adds up, over the document's links, in how many documents their pair is
    linked; ``n_best`` counts the links that are the most common ones of their first token.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "token-alignment")
    cut_texts(docs, tokenizers).write.option("compression", "zstd").parquet(f"{path}/texts")
    found = spark.read.parquet(f"{path}/texts")
    pair_counts(found, len(_cutter(tokenizers).b_bytes)).write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs")
    floor, known, count, best = _frequent(counts, frequent_pairs)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1024):
            pairs, times = pc.list_flatten(batch["pairs"]).to_numpy(), pc.list_flatten(batch["times"]).to_numpy()
            row = pc.list_parent_indices(batch["pairs"]).to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            at, of, n = at[hit], row[hit], times[hit].astype(np.int64)
            sums, bests = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(sums, of, n * count[at])
            np.add.at(bests, of, n * best[at])
            starts = pa.array(np.append(0, np.cumsum(np.bincount(row[~hit], minlength=len(batch)))).astype(np.int32))
            left = {c: pa.ListArray.from_arrays(starts, pa.array(v[~hit])) for c, v in (("pairs", pairs), ("times", times))}
            report = {c: batch[c] for c in batch.schema.names} | left
            yield pa.RecordBatch.from_pydict(report | {"n_best": pa.array(bests), "count_sum": pa.array(sums)})

    # Links that were looked up leave the lists of pairs.
    report = found.mapInArrow(look_up, f"{_FOUND}, n_best long, count_sum long")
    if floor:
        rare = report.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        rare = rare.select("row", "link.times", F.col("link.pairs").alias("pair")).join(counts.where(F.col("count") <= floor), "pair")
        more = rare.groupBy("row").agg(F.sum(F.expr("times * int(best)")).alias("b"), F.sum(F.expr("times * count")).alias("s"))
        report = report.join(more, "row", "left").withColumns(
            {"n_best": F.col("n_best") + F.coalesce("b", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("s", F.lit(0))}
        )
    return report.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
