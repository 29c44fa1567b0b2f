"""Mix the documents of several sources to target weights.

Sources share the words of the whole corpus by weight. No source is repeated more than
``MAX_EPOCHS`` times: what a small source cannot take is shared again among the others.
Within its source every document has a hash-random place. A source gives whole epochs first
and then, in the order of those places, documents up to its exact budget of words; only the
document at the cut gives part of its words.

The order is global per source, yet no task sorts a whole source. The places of a source
are cut into ``RANGES`` equal ranges. Words are summed per range, the running total over the
ranges (a bounded number of rows) finds the range that holds the cut, and only the documents
of that range are sorted. All of it runs in built-in expressions.

Defined cases: a NULL text has no words and takes none; NULL is a source of its own, the
last; repeated rows count as documents of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import materialize
from .text import word_count

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: A source gives each document at most this many times.
MAX_EPOCHS = 3
#: Ranges of places per source; bounds the rows of every sort to a source's 8,192nd part.
RANGES = 1 << 13

SIZE, SOURCE_SIZE, TARGET, TAKEN = "size", "source_size", "target", "taken"
_PLACE, _RANGE, _SOURCE = "_place", "_range", "_source"


def with_places(docs: DataFrame, *, seed: int = 17) -> DataFrame:
    """Add each document's number of words and its hash-random place within its source.

    The place depends on the document alone, so every run gives the same mix. The text takes
    part in it, so that rows without an id do not share one place. Columns of ``docs`` that
    bear the name of a column added here or by ``mix`` are replaced.
    """
    docs = docs.drop(SIZE, SOURCE_SIZE, TARGET, TAKEN)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    ranged = docs.withColumn(SIZE, word_count(F.col("text"))).withColumn(_PLACE, place)
    width = (1 << 63) // RANGES
    return ranged.withColumn(_RANGE, F.expr(f"{_PLACE} div {width}L"))


def source_targets(
    sizes: DataFrame, *, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Filling by weight with a ceiling per source has a closed form: every source gets
    ``level * weight`` or its ceiling, whichever is less. With the sources in order of
    ceiling per weight, the level is the largest of "what is left divided by the weights
    left" over all of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = (F.row_number().over(by_name) - 1) % len(weights)
    ceiling = F.col(SOURCE_SIZE) * float(max_epochs)
    weighted = sizes.withColumn("_weight", F.get(cycle, rank)).withColumn("_ceiling", ceiling)
    everything = Window.partitionBy()
    by_ceiling = Window.orderBy(F.col("_ceiling") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    later = by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum(SOURCE_SIZE).over(everything) - F.coalesce(F.sum("_ceiling").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("_level", left / F.sum("_weight").over(later))
    level = F.max("_level").over(everything)
    return levels.withColumn(TARGET, F.least("_ceiling", level * F.col("_weight"))).select(
        "source", SOURCE_SIZE, TARGET
    )


def source_cuts(placed: DataFrame, **options) -> DataFrame:
    """Per source: size, target, whole epochs, the range that holds the cut, and the words
    still to take from that range. ``placed`` comes from ``with_places``."""
    ranges = placed.groupBy("source", _RANGE).agg(F.sum(SIZE).alias("_words"))
    ranges = materialize(ranges)
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias(SOURCE_SIZE))
    budget = F.round(TARGET).cast("long")
    epochs = F.when(F.col(SOURCE_SIZE) > 0, F.expr(f"_budget div {SOURCE_SIZE}")).otherwise(0)
    targets = (
        source_targets(sizes, **options)
        .withColumn("_budget", budget)
        .withColumn("_epochs", epochs)
        .withColumn("_rest", F.col("_budget") - F.col("_epochs") * F.col(SOURCE_SIZE))
    )
    before = Window.partitionBy("source").orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    r, t = running.alias("r"), targets.alias("t")
    holds_cut = (F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words"))
    return (
        r.join(t, F.col("r.source").eqNullSafe(F.col("t.source")))
        .groupBy(F.col("t.source").alias(_SOURCE), SOURCE_SIZE, TARGET, "_epochs")
        .agg(
            F.max(F.when(holds_cut, F.col(_RANGE))).alias("_cut_range"),
            F.max(F.when(holds_cut, F.col("_rest") - F.col("_before"))).alias("_cut_words"),
        )
    )


def mix(placed: DataFrame, **options) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    ``placed`` comes from ``with_places``. Only the documents of one range per source are
    shuffled; all others are decided where they are read.
    """
    cuts = small_side(source_cuts(placed, **options))
    rows = placed.join(cuts, placed["source"].eqNullSafe(cuts[_SOURCE]))
    # A source without words has no cut; none of its documents gives anything.
    cut = F.coalesce(F.col("_cut_range"), F.lit(-1))
    whole = F.col("_epochs") * F.col(SIZE)
    outside = rows.where(F.col(_RANGE) != cut)
    outside = outside.withColumn(TAKEN, whole + F.when(F.col(_RANGE) < cut, F.col(SIZE)).otherwise(0))
    order = Window.partitionBy(_SOURCE, _RANGE).orderBy(_PLACE, "doc_id", SIZE)
    before = F.coalesce(F.sum(SIZE).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col(SIZE), F.col("_cut_words") - before))
    inside = rows.where(F.col(_RANGE) == cut).withColumn(TAKEN, whole + part)
    return outside.unionByName(inside).drop(
        _PLACE, _RANGE, _SOURCE, "_epochs", "_cut_range", "_cut_words"
    )


def first_words(text: Column, n: Column) -> Column:
    """The beginning of ``text`` up to its n-th word, white space between words kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """One row per copy of a document in the mix, numbered by ``epoch`` from 1.

    The last copy of the document at a source's cut holds only the words that the budget
    takes. Documents of which the mix takes nothing have no row.
    """
    copies = F.expr(f"CASE WHEN {TAKEN} > 0 THEN sequence(1L, ({TAKEN} + {SIZE} - 1) div {SIZE}) END")
    rows = mixed.withColumn("epoch", F.explode(copies))
    words = F.least(F.col(SIZE), F.col(TAKEN) - (F.col("epoch") - 1) * F.col(SIZE))
    text = F.when(words < F.col(SIZE), first_words(F.col("text"), words)).otherwise(F.col("text"))
    return rows.withColumn("text", text).withColumn("words", words).drop(TAKEN, SIZE)
