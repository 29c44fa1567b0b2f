"""Find benchmark items inside training documents.

An item is found in a document when some window of the document, as many words long as the
item, has nearly the same shingles: the weighted Jaccard similarity of their runs of
``SHINGLE_WORDS`` words, each weighing as often as it occurs, is at least ``SIMILARITY``.

1. Windows. A window that similar lacks at most a fifth of the item's shingles, so it holds
   one of any fifth-and-one of them. The rarest of each item are looked up in all documents,
   and each place where one occurs gives the window that lines it up with the item.
2. SimHash. Windows and items get 64-bit fingerprints of their words. These are cut into one
   block more than the largest bit distance; fingerprints within that distance have a block
   in common, and a join on the blocks finds them all.
3. The exact similarity decides.

All of it runs in built-in expressions. Document texts are never shuffled.

Words are runs of letters and digits in lower case, so punctuation does not hide a copy.

Defined cases: an item with fewer words than a shingle is too short to be told from chance and
matches nothing; a NULL text has no words; equal items are each reported; documents without a
doc_id cannot be named and are not searched; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Largest bit distance of the fingerprints of a window and an item that are compared exactly.
#: Windows as similar as that differ in a ninth of their words at most, or 10 bits on average.
MAX_BITS = 21


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array().cast("array<string>"))


def _shingles(words: str) -> Column:
    """Hashes of all runs of words, in order; ``words`` names a column."""
    last = F.size(words) - SHINGLE_WORDS
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)]))


def _counted(shingles: str) -> Column:
    """Shingles with repeats told apart, so that sets of them compare like bags."""
    repeat = lambda x, i: F.size(F.filter(F.slice(F.col(shingles), F.lit(1), i), lambda y: y == x))
    return F.transform(shingles, lambda x, i: F.xxhash64(x, repeat(x, i)))


def _simhash(words: str) -> Column:
    """A bit is set when it is set in more than half of the words' hashes."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    ones = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(2 * ones(b) > F.size(words), 1).otherwise(0))
    return F.conv(F.array_join(bits, ""), 2, 16)


def _blocks(bits: str) -> Column:
    """The binary digits of a fingerprint in blocks of nearly equal length, each with its place."""
    digits = F.lpad(F.conv(bits, 16, 2), 64, "0")
    edges = [64 * i // (MAX_BITS + 1) for i in range(MAX_BITS + 2)]
    return F.array(*[F.concat(F.lit(f"{a}:"), F.substring(digits, a + 1, b - a)) for a, b in zip(edges, edges[1:])])


def _distance(a: str, b: str) -> Column:
    return F.expr(f"bit_count(cast(conv({a}, 16, -10) as bigint) ^ cast(conv({b}, 16, -10) as bigint))")


def benchmark_index(items: DataFrame) -> DataFrame:
    """(item_id, item_size, item_shingles, item_bits) of every item that is long enough."""
    found = items.select("item_id", _words("text").alias("_words")).withColumn("item_shingles", _shingles("_words"))
    found = found.where(F.size("item_shingles") > 0)
    columns = ["item_id", F.size("_words").alias("item_size"), "item_shingles", _simhash("_words").alias("item_bits")]
    return materialize(found.select(*columns))


def _rare_shingles(index: DataFrame) -> DataFrame:
    """(shingle, item_id, item_size, place): for every item the rarest fifth and one more."""
    places = index.select("item_id", "item_size", F.size("item_shingles").alias("_n"), F.posexplode("item_shingles").alias("place", "shingle"))
    often = places.groupBy("shingle").agg(F.count("*").alias("_often"))
    order = Window.partitionBy("item_id").orderBy("_often", "shingle", "place")
    ranked = places.join(often, "shingle").withColumn("_rank", F.row_number().over(order))
    enough = F.floor(F.col("_n") * (1 - SIMILARITY) + 1e-6) + 1
    return ranked.where(F.col("_rank") <= enough).select("shingle", "item_id", "item_size", "place")


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): every document and item found in it, with the
    most similar window and its first word, counted from 0."""
    index = benchmark_index(items)
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    words = texts.select("doc_id", _words("text").alias("_words"))
    shingles = words.select("doc_id", F.size("_words").alias("_size"), F.posexplode(_shingles("_words")).alias("_at", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("_at") - F.col("place"), F.col("_size") - F.col("item_size")))
    windows = (
        shingles.join(small_side(_rare_shingles(index)), "shingle")
        .select("doc_id", F.struct("item_id", start.alias("first_word"), "item_size").alias("_window"))
        .distinct()
    )
    # One row per document that holds anything, to be met where the document is read.
    windows = small_side(windows.groupBy("doc_id").agg(F.collect_set("_window").alias("_windows")))
    cut = words.join(windows, "doc_id").select("doc_id", "_words", F.inline("_windows"))
    cut = cut.select("doc_id", "item_id", "first_word", F.expr("slice(_words, first_word + 1, item_size)").alias("_words"))
    prints = materialize(cut.withColumn("_bits", _simhash("_words")).withColumn("_shingles", _shingles("_words")).drop("_words"))
    known = index.withColumn("_block", F.explode(_blocks("item_bits")))
    near = (
        prints.withColumn("_block", F.explode(_blocks("_bits")))
        .join(known, ["item_id", "_block"])
        .where(_distance("_bits", "item_bits") <= MAX_BITS)
        .dropDuplicates(["doc_id", "item_id", "first_word"])
    )
    common = F.size(F.array_intersect(_counted("_shingles"), _counted("item_shingles")))
    similarity = common / (F.size("_shingles") + F.size("item_shingles") - common)
    found = near.withColumn("similarity", similarity).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.before")).alias("first_word")
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = small_side(find_items(docs, items).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
