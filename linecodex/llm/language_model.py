"""Score texts with a hierarchical Pitman-Yor language model.

A text is a sequence of lower-case words and one end. Its probability is a product over its
tokens, each given the token before it (the end, for the first one). Every preceding word is a
restaurant of its own, whose dishes are the words that follow it. All of these restaurants share
one parent, and the parent's own base spreads half of its mass evenly over the known words and
keeps half for words never seen.

Customers (the counted tokens) are seated at tables by Gibbs sampling: in each sweep every
dish's customers are seated anew, given all others; a customer opens a new table in proportion
to what the parent gives the dish, and each table is a customer of the parent. Tables are
averaged over the sweeps after the first ones. The parent is seated anew after each round of
sweeps, from the tables of all restaurants.

The pairs of words are dealt into buckets by the preceding word, each small enough for one task,
and stay there: a round of seating sends out only how many tables each word has. Restaurants
with many customers are spread over several buckets, and each takes the others to have as many
tables a customer as itself. Pairs travel and are stored as compressed lists in which the most
common words are short numbers. Tasks hold only the most common words and pairs, up to a fixed
number; for seating, every other word takes the average of what the parent gives such words. For
scoring, all words and pairs count with their own values.

Defined cases: a NULL or empty text is just an end; rows that repeat a doc_id are scored as
one document, their tokens and scores added up; with nothing to learn from, all words are
unknown; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import new_output_dir
from .suffixes import HashedBytes, mixed
from .text import in_parts

#: The most common words and pairs of words that every task holds.
CACHED, CACHED_PAIRS = 1 << 20, 1 << 20
#: Discount and concentration of all restaurants.
DISCOUNT, STRENGTH = 0.7, 10.0
SWEEPS, DISCARDED = 10, 4
#: How often all restaurants are seated with a new parent.
ROUNDS = 2
#: Customers of one restaurant that are seated together.
_PIECE = 1 << 17
#: Training tokens of one bucket.
_BUCKET = 1 << 21
#: Bytes of text handled together, unless a single text is longer.
_CHUNK = 1 << 18
#: Tokens that a task gathers before it passes them on.
_TOKENS = 1 << 19
#: Words that are seated together at the parent's tables.
_WORDS = 1 << 17
_END = np.uint64(1)


def tokens_of(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, text of each token, word hash), chunk by chunk; the end of a text has the
    hash 1."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or "") < _CHUNK):
            size += len(texts[last] or "")
            last += 1
        encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts[first:last]]
        data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(space[:-1] != space[1:]) + 1
        starts, ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in encoded])
        in_text = np.repeat(np.arange(last - first), np.diff(np.searchsorted(starts, text_ends), prepend=0))
        at = np.arange(len(starts)) + in_text
        n = len(starts) + last - first
        words, of = np.full(n, _END), np.zeros(n, np.int64)
        words[at] = mixed(HashedBytes(data).of(starts, ends - starts)) | np.uint64(2)
        of[at] = in_text
        closing = np.bincount(in_text, minlength=last - first).cumsum() + np.arange(last - first)
        of[closing] = np.arange(last - first)
        yield first, of, words
        first = last


def _before(words: np.ndarray) -> np.ndarray:
    return np.concatenate(([_END], words[:-1]))


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


class HashIndex:
    """Finds 64-bit hashes among sorted ones, starting at the first with the same leading bits."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.keys = np.append(keys, ~np.uint64(0))
        self.size = len(keys)

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Where each wanted hash is among the keys, or -1."""
        at = self.first[(wanted >> self.shift).view(np.int64)]
        found = self.keys[at]
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            at[behind] += 1
            found[behind] = self.keys[at[behind]]
            behind = behind[found[behind] < wanted[behind]]
        at[(found != wanted) | (at == self.size)] = -1
        return at


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows without their text, row of each token, word before it, word), many tokens at a time."""
    rows, tokens, n_rows, n_tokens = [], [], 0, 0
    for batch in in_parts(batches):
        other = batch.drop_columns(["text"]).to_pandas()
        for first, of, words in tokens_of(batch["text"].to_pylist()):
            tokens.append((of + n_rows, _before(words), words))
            rows.append(other[first : first + of[-1] + 1])
            n_rows, n_tokens = n_rows + of[-1] + 1, n_tokens + len(words)
            if n_tokens >= _TOKENS:
                yield pd.concat(rows, ignore_index=True), *map(np.concatenate, zip(*tokens))
                rows, tokens, n_rows, n_tokens = [], [], 0, 0
    if tokens:
        yield pd.concat(rows, ignore_index=True), *map(np.concatenate, zip(*tokens))


def _map_texts(docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pd.DataFrame]], fields: str) -> DataFrame:
    """``docs.mapInPandas``, but only the texts at work become Python strings, not whole batches."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in work(batches):
            yield pa.RecordBatch.from_pandas(found, schema, preserve_index=False)

    return docs.mapInArrow(rows, fields)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for _, _, _, words in _gathered(batches):
        word, n = np.unique(words, return_counts=True)
        yield pd.DataFrame({"word": word.view(np.int64), "n": n})


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: all first bytes, all second ones, and so on.

    They take as many bytes as the largest one needs, which comes first; negative ones take eight.
    """
    if len(values) and values.min() >= 0:
        values = values.astype(np.min_scalar_type(values.max()))
    data = zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())
    return bytes([values.itemsize]) + data


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(memoryview(data)[1:]), np.uint8).reshape(data[0], -1)
    values = np.ascontiguousarray(columns.T).view(f"u{data[0]}").ravel()
    return values.astype(dtype, copy=False)


class CommonWords:
    """The most common words, numbered from the most common one on."""

    def __init__(self, counted: pd.DataFrame) -> None:
        counted = counted.sort_values(["n", "word"], ascending=False)
        self.words, self.n = counted["word"].to_numpy().view(np.uint64), counted["n"].to_numpy()
        self.order = np.argsort(self.words).astype(np.int32)
        self.index = HashIndex(self.words[self.order])

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for all others."""
        at = self.index.places(words)
        return np.where(at >= 0, self.order[at], np.int32(-1)) if len(self.order) else at

    def aligned(self, rows: pd.DataFrame, column: str) -> np.ndarray:
        """``column`` of ``rows``, which hold these words in any order, by number."""
        values = np.zeros(len(self.words))
        values[self.numbers(rows["word"].to_numpy().view(np.uint64))] = rows[column]
        return values

    def pack(self, words: np.ndarray, numbers: np.ndarray) -> dict[str, bytes]:
        return {"": _packed(numbers + 1), "_rare": _packed(words[numbers < 0])}

    def unpack(self, row: dict, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The words of a list and their numbers."""
        numbers = _unpacked(row[name], np.int32) - np.int32(1)
        words, common = np.empty(len(numbers), np.uint64), numbers >= 0
        words[common] = self.words[numbers[common]]
        words[~common] = _unpacked(row[f"{name}_rare"], np.uint64)
        return words, numbers

    def places(self, words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All common words and the others among ``words``, and where each of ``words`` is in there."""
        rare = np.flatnonzero(numbers < 0)
        others, of = np.unique(words[rare], return_inverse=True)
        at = numbers.astype(np.int64)
        at[rare] = len(self.words) + of
        return np.concatenate((self.words, others)), at

    def deal(
        self, before: np.ndarray, word: np.ndarray, leads: np.ndarray, follows: np.ndarray, buckets: int, **more: np.ndarray
    ) -> Iterator[dict]:
        """One row of compressed lists for each bucket; ``leads`` and ``follows`` number the words.

        A pair's bucket depends on the word before and, in large restaurants, on the word.
        """
        room = before.copy()
        large = np.flatnonzero(leads >= 0)
        large = large[self.n[leads[large]] >= _PIECE]
        pieces = (self.n[leads[large]] // _PIECE + 1).astype(np.uint64)
        room[large] += mixed(word[large]) % pieces
        bucket = (mixed(room) % np.uint64(buckets)).astype(np.int64)
        # Numbers that end in the place sort faster than places by number.
        places, numbers = len(bucket).bit_length(), len(self.words).bit_length()
        order = np.sort((((bucket << numbers) + leads + 1) << places) + np.arange(len(bucket))) & ((1 << places) - 1)
        bucket, before, word, leads, follows = (x[order] for x in (bucket, before, word, leads, follows))
        more = {k: v[order] for k, v in more.items()}
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        for i in map(slice, edges[:-1], edges[1:]):
            lists = {f"before{k}": v for k, v in self.pack(before[i], leads[i]).items()}
            lists |= {f"word{k}": v for k, v in self.pack(word[i], follows[i]).items()}
            yield {"bucket": bucket[i.start], **lists, **{k: _packed(v[i]) for k, v in more.items()}}


_LISTS = "bucket int, before binary, before_rare binary, word binary, word_rare binary"


def _numbers(common: CommonWords, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the word before each word and of the words, which are whole texts."""
    follows = common.numbers(words)
    return np.concatenate((common.numbers(np.array([_END])), follows[:-1])), follows


def _merged(before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal pairs together, and where in it each pair begins."""
    key = _pair(before, word)
    order = np.argsort(key)
    key = key[order]
    return order, np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))


def seat(customers: np.ndarray, new_table: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Number of tables that each dish's customers take, seated one after the other.

    ``new_table`` weighs opening a table against joining one of the n - discount * tables. From
    sixteen customers on, groups of an eighth of those present are seated at once.
    """
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    active = np.flatnonzero(customers > 1)
    while len(active):
        n, t = seated[active], tables[active]
        group = np.minimum(np.maximum(1, n // 8), customers[active] - n)
        weight = new_table[active]
        chance = weight / (weight + n - DISCOUNT * t)
        opened = (random.random(len(active)) < chance).astype(np.int64)
        several = np.flatnonzero(group > 1)
        opened[several] = random.binomial(group[several], chance[several])
        tables[active], seated[active] = t + opened, n + group
        active = active[seated[active] < customers[active]]
    return tables


def _seat_bucket(
    before: np.ndarray,
    word: np.ndarray,
    leads: np.ndarray,
    follows: np.ndarray,
    n: np.ndarray,
    common: CommonWords,
    parents: np.ndarray,
    other: float,
) -> np.ndarray:
    """Tables of each pair, summed over the sweeps that count. Pairs of one restaurant are together."""
    starts = np.concatenate(([True], before[1:] != before[:-1]))
    room, host = np.cumsum(starts) - 1, leads[starts]
    here = np.bincount(room, n)
    whole = np.where(host >= 0, common.n[host], here) if len(common.n) else here
    ones, several = np.bincount(room, n == 1), np.flatnonzero(n > 1)
    customers, of, number = n[several], room[several], follows[several]
    parent = np.where(number >= 0, parents[number], other) if len(parents) else np.full(len(several), other)
    random = np.random.default_rng(int(word[0]))
    tables, total = np.ones(len(several), np.int64), np.full(len(n), SWEEPS - DISCARDED)
    total[several] = 0
    for sweep in range(SWEEPS):
        in_room = (ones + np.bincount(of, tables, len(ones))) * whole / here
        tables = seat(customers, (STRENGTH + DISCOUNT * in_room)[of] * parent, random)
        if sweep >= DISCARDED:
            total[several] += tables
    return total


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again."""
    path = new_output_dir(df.sparkSession, "language-model")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All rows in fewer, larger batches, none of them empty."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= _WORDS:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)


def _parent(sent: DataFrame) -> tuple[DataFrame, float]:
    """``sent`` with the parent's probability of each word, and that of a new word.

    ``sent`` has the customers of each word: its tables in all restaurants.
    """
    known, total = sent.agg(F.count("*"), F.coalesce(F.sum("customers"), F.lit(0))).first()
    each = 0.5 / max(known, 1)

    def seated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _together(batches):
            random = np.random.default_rng(rows["word"].to_numpy()[:1].view(np.uint64))
            tables, mean = np.ones(len(rows)), np.zeros(len(rows))
            for sweep in range(SWEEPS):
                weight = (STRENGTH + DISCOUNT * known * tables.mean()) * each
                tables = seat(rows["customers"].to_numpy(), np.full(len(rows), weight), random)
                if sweep >= DISCARDED:
                    mean += tables / (SWEEPS - DISCARDED)
            yield rows.assign(mean=mean)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sent.schema)
    placed = _stored(sent.mapInPandas(seated, f"{fields}, mean double"))
    fresh = STRENGTH + DISCOUNT * (placed.agg(F.sum("mean")).first()[0] or 0)
    share = (F.col("customers") - DISCOUNT * F.col("mean") + fresh * each) / (STRENGTH + total)
    return placed.withColumn("parent", share).drop("mean"), (0.5 if known else 1.0) * fresh / (STRENGTH + total)


@dataclass
class LanguageModel:
    """P(word | before) = own / (STRENGTH + n of before) + rest of before * parent of word."""

    vocabulary: DataFrame  # (word, n, parent, rest) of all training words
    seated: DataFrame  # all training pairs with their tables, as compressed lists by bucket
    common: Broadcast[CommonWords]
    buckets: int
    n_tokens: int
    n_words: int
    new_word: float  # what the parent gives a word never seen

    def pairs_from(self, least: int) -> DataFrame:
        """(before, word, n, own) of all training pairs that occur at least so often."""
        common = self.common

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row in _rows(batches):
                (before, _), (word, _), n, tables = _seated_pairs(row, common.value)
                i = np.flatnonzero(n >= least)
                own = n[i] - DISCOUNT * tables[i]
                yield pd.DataFrame({"before": before[i].view(np.int64), "word": word[i].view(np.int64), "n": n[i], "own": own})

        return self.seated.mapInPandas(rows, "before long, word long, n long, own double")

    @property
    def pairs(self) -> DataFrame:
        return self.pairs_from(1)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_dict("records")


def _seated_pairs(row: dict, common: CommonWords) -> tuple[tuple, tuple, np.ndarray, np.ndarray]:
    """(before, word, n, mean tables) of a bucket; words come with their numbers."""
    n, tables = _unpacked(row["n"], np.int64), _unpacked(row["tables"], np.int64)
    return common.unpack(row, "before"), common.unpack(row, "word"), n, tables / (SWEEPS - DISCARDED)


def _tables_by_word(row: dict, common: CommonWords) -> pd.DataFrame:
    """(word, customers it sends to the parent, tables and customers of its own restaurant) of a bucket."""
    before, word, n, tables = _seated_pairs(row, common)
    both, of = common.places(*map(np.concatenate, zip(word, before)))
    sums = [np.bincount(i, v, len(both)) for i, v in ((of[: len(n)], tables), (of[len(n) :], tables), (of[len(n) :], n))]
    here = np.flatnonzero(sums[0] + sums[2])
    here = here[np.argsort(both[here])]
    customers, room, n = (x[here] for x in sums)
    return pd.DataFrame({"word": both[here].view(np.int64), "customers": customers, "room": room, "n": n.astype(np.int64)})


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all texts of ``docs``."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    words = _stored(_map_texts(texts, _count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n_words, n_tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = _least(words.groupBy("n").agg(F.count("*").alias("rows")), CACHED)
    common = docs.sparkSession.sparkContext.broadcast(CommonWords(words.where(F.col("n") >= least).toArrow().to_pandas()))
    buckets = n_tokens // _BUCKET + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for _, _, before, word in _gathered(batches):
            leads, follows = _numbers(common.value, word)
            order, edges = _merged(before, word)
            i, n = order[edges], np.diff(np.append(edges, len(order)))
            yield pd.DataFrame(common.value.deal(before[i], word[i], leads[i], follows[i], buckets, n=n))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = common.value.unpack
        lists = [(*unpack(r, "before"), *unpack(r, "word"), _unpacked(r["n"], np.int64)) for r in _rows(batches)]
        if lists:
            before, leads, word, follows, n = map(np.concatenate, zip(*lists))
            lists.clear()
            order, edges = _merged(before, word)
            i, n = order[edges], np.add.reduceat(n[order], edges)
            before, word, leads, follows = (x[i] for x in (before, word, leads, follows))
            yield pd.DataFrame(common.value.deal(before, word, leads, follows, buckets, n=n))

    dealt = _map_texts(texts, deal, f"{_LISTS}, n binary").repartitionById(buckets, F.col("bucket"))
    pairs = _stored(dealt.mapInPandas(merge, f"{_LISTS}, n binary"))

    def tables_sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Tables that each word has and that its own restaurant has, in one bucket."""
        for row in _rows(batches):
            yield _tables_by_word(row, common.value)

    sent = words.withColumn("customers", F.col("n"))
    for last in range(ROUNDS, 0, -1):
        parent, new_word = _parent(sent)
        held = parent.where(F.col("n") >= least).select("word", "parent").toArrow().to_pandas()
        parents = docs.sparkSession.sparkContext.broadcast(common.value.aligned(held, "parent"))
        other = (1 - new_word - float(held["parent"].sum())) / max(n_words - len(held), 1)
        seating, sending = _seating(common, parents, other), tables_sent
        if last == 1:
            seated = pairs = _stored(pairs.mapInPandas(seating, f"{_LISTS}, n binary, tables binary"))
        else:
            # One step, as Spark starts a Python worker for each.
            sending = _then(seating, tables_sent)
        sums = [F.sum(c).alias(c) for c in ("customers", "room", "n")]
        sent = pairs.mapInPandas(sending, "word long, customers double, room double, n long").groupBy("word").agg(*sums)
        sent = _stored(sent.withColumn("customers", F.greatest(F.round("customers"), F.lit(1)).cast("long")))
    parent, new_word = _parent(sent)
    # Every word is followed by one token, so its count is also that of its restaurant.
    rest = (STRENGTH + DISCOUNT * F.col("room")) / (STRENGTH + F.col("n"))
    vocabulary = parent.select("word", "n", "parent", rest.alias("rest"))
    return LanguageModel(vocabulary, seated, common, buckets, n_tokens, n_words, new_word)


def _then(first: Callable, second: Callable) -> Callable:
    return lambda batches: second(first(batches))


def _seating(common: Broadcast[CommonWords], parents: Broadcast[np.ndarray], other: float) -> Callable:
    def tables_of(row: dict) -> bytes:
        pairs = [*common.value.unpack(row, "before"), *common.value.unpack(row, "word"), _unpacked(row["n"], np.int64)]
        order = np.argsort(pairs[0], kind="stable")
        before, leads, word, follows, n = (pairs.pop(0)[order] for _ in range(5))
        tables = np.empty_like(n)
        tables[order] = _seat_bucket(before, word, leads, follows, n, common.value, parents.value, other)
        return _packed(tables)

    def seated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(batches):
            yield pd.DataFrame([row | {"tables": tables_of(row)}])

    return seated


def _least(sizes: DataFrame, limit: int) -> int:
    """The smallest n so that at most ``limit`` rows have it or more; ``sizes`` has the rows of each n."""
    by_n = sizes.toArrow().to_pandas().sort_values("n", ascending=False)
    taken = by_n["n"][by_n["rows"].cumsum() <= limit]
    return int(taken.min()) if len(taken) else 1 << 62


def score_texts(docs: DataFrame, model: LanguageModel, held_out: Column) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (unigram counts plus 0.1) and score, both log10 of the text's
    probability."""
    spark, common, buckets = docs.sparkSession, model.common, model.buckets

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in _rows(batches):
            n, rows = np.unique(_unpacked(row["n"], np.int64), return_counts=True)
            yield pd.DataFrame({"n": n, "rows": rows})

    by_n = model.seated.mapInPandas(sizes, "n long, rows long").groupBy("n").agg(F.sum("rows").alias("rows"))
    top_pairs = model.pairs_from(_least(by_n, CACHED_PAIRS)).toArrow().to_pandas()
    pair = _pair(*(top_pairs[c].to_numpy().view(np.uint64) for c in ("before", "word")))
    by_pair = np.argsort(pair)
    least = int(common.value.n.min()) if len(common.value.n) else 1 << 62
    top = model.vocabulary.where(F.col("n") >= least).toArrow().to_pandas()
    values = [common.value.aligned(top, c) for c in ("parent", "rest")]
    shared = spark.sparkContext.broadcast([*values, HashIndex(pair[by_pair]), top_pairs["own"].to_numpy()[by_pair]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        """One row per document with what is known here, and lists of the tokens whose pair isn't."""
        parent, rest, pairs, own = shared.value
        for docs, of, before, word in _gathered(batches):
            leads, follows = _numbers(common.value, word)
            known = np.flatnonzero(follows >= 0)
            found = np.flatnonzero((leads >= 0) & (follows >= 0))
            place = pairs.places(_pair(before[found], word[found]))
            found, place = found[place >= 0], place[place >= 0]
            chance = own[place] / (STRENGTH + common.value.n[leads[found]]) + rest[leads[found]] * parent[follows[found]]
            yield docs.assign(
                bucket=np.arange(len(docs)) % buckets,
                score=np.bincount(of[found], np.log10(chance), len(docs)),
                base=np.bincount(of[known], np.log10(common.value.n[follows[known]] + 0.1), len(docs)),
                known=np.bincount(of[known], minlength=len(docs)),
                tokens=np.bincount(of, minlength=len(docs)),
                **dict.fromkeys(("before", "before_rare", "word", "word_rare", "doc")),
            )
            asked = np.delete(np.arange(len(word)), found)
            ids = docs["doc_id"].to_numpy()[of[asked]]
            if len(asked):
                lists = common.value.deal(before[asked], word[asked], leads[asked], follows[asked], buckets, doc=ids)
                yield pd.DataFrame(lists).assign(**dict.fromkeys(("doc_id", "held_out", "score", "base", "known", "tokens")))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scores of common words, summed by document; other words one by one, to be looked up.

        The bucket's pairs come first.
        """
        parent, rest, _, _ = shared.value
        pairs, own = HashIndex(np.empty(0, np.uint64)), np.empty(0)
        rooms, customers, left = HashIndex(np.empty(0, np.uint64)), np.empty(0), np.empty(0)
        nothing = {"held_out": None, "base": 0.0, "known": 0, "tokens": 0}
        for batch in batches:
            sums = batch[batch["before"].isna()]
            # No word has the hash 4 * i; such keys spread these rows over the join's tasks.
            yield sums[["doc_id", "held_out", "score", "base", "known", "tokens"]].assign(word=np.arange(len(sums)) * 4, own=None, rest=None)
            for row in batch[batch["before"].notna()].to_dict("records"):
                if row["tables"] is not None:
                    (before, leads), (word, _), n, tables = _seated_pairs(row, common.value)
                    key = _pair(before, word)
                    order = np.argsort(key)
                    pairs, own = HashIndex(key[order]), (n - DISCOUNT * tables)[order]
                    rare = np.flatnonzero(leads < 0)
                    names, of = np.unique(before[rare], return_inverse=True)
                    rooms, customers = HashIndex(names), np.bincount(of, n[rare], len(names))
                    left = (STRENGTH + DISCOUNT * np.bincount(of, tables[rare], len(names))) / (STRENGTH + customers)
                    continue
                (before, leads), (word, follows) = common.value.unpack(row, "before"), common.value.unpack(row, "word")
                doc, of = np.unique(_unpacked(row["doc"], np.int64), return_inverse=True)
                n, spread = np.zeros(len(word)), np.ones(len(word))
                i = np.flatnonzero(leads >= 0)
                n[i], spread[i] = common.value.n[leads[i]], rest[leads[i]]
                i = np.flatnonzero(leads < 0)
                room = rooms.places(before[i])
                i, room = i[room >= 0], room[room >= 0]
                n[i], spread[i] = customers[room], left[room]
                place = pairs.places(_pair(before, word))
                mine = np.zeros(len(word))
                mine[place >= 0] = own[place[place >= 0]]
                mine /= STRENGTH + n
                i, rare = np.flatnonzero(follows >= 0), np.flatnonzero(follows < 0)
                score = np.bincount(of[i], np.log10(mine[i] + spread[i] * parent[follows[i]]), len(doc))
                yield pd.DataFrame({"doc_id": doc, "score": score, "word": doc * 4, "own": None, "rest": None, **nothing})
                yield pd.DataFrame(
                    {"doc_id": doc[of[rare]], "score": 0.0, "word": word[rare].view(np.int64), "own": mine[rare], "rest": spread[rare], **nothing}
                )

    no_id = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        held_out.alias("held_out"),
    )
    sums = "doc_id long, held_out boolean, score double, base double, known long, tokens long"
    dealt = _map_texts(rows, deal, f"{_LISTS}, doc binary, {sums}").unionByName(model.seated, allowMissingColumns=True)
    dealt = dealt.repartitionById(buckets, F.col("bucket")).sortWithinPartitions(F.col("tables").isNull())
    asked = dealt.mapInPandas(look_up, f"{sums}, word long, own double, rest double")
    rare = model.vocabulary.where(F.col("n") < least).select("word", "n", "parent")
    looked_up = F.col("own").isNotNull()
    chance = F.col("own") + F.col("rest") * F.coalesce("parent", F.lit(model.new_word))
    scored = asked.join(rare, "word", "left").select(
        "doc_id",
        "held_out",
        F.when(looked_up, F.log10(chance)).otherwise(F.col("score")).alias("score"),
        F.when(looked_up, F.log10(F.coalesce("n", F.lit(0)) + 0.1)).otherwise(F.col("base")).alias("base"),
        F.when(looked_up, F.col("n").isNotNull().cast("long")).otherwise(F.col("known")).alias("known"),
        "tokens",
    )
    summed = scored.groupBy("doc_id").agg(
        F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("score", "base", "known", "tokens")]
    )
    norm = float(np.log10(model.n_tokens + 0.1 * (model.n_words + 1)))
    return summed.select(
        F.nullif("doc_id", no_id).alias("doc_id"),
        "held_out",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * norm).alias("base_score"),
        "score",
    )
