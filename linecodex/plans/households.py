"""Household-level views of the decoded lines.

A household is a (time_of_interview, full_household_identifier) pair. The identifier of
twenty zeros stands for a blank id; it is by far the most frequent value, so it is left out
before any grouping, and it never becomes a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..household_survey import BLANK_HOUSEHOLD_ID, GEO_DIVISION_LABELS, FAMILY_INCOME_LABELS
from ..operators.decode import decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.packed_labels import PackedLabels
from ..operators.tabulate import frequency, with_share
from ..sources import tables

HOUSEHOLD = ("time_of_interview", "full_household_identifier")


def has_household_id() -> Column:
    return F.col("full_household_identifier") != F.lit(BLANK_HOUSEHOLD_ID)


def _members(spark: SparkSession, tables_dir: str, *labels: str) -> DataFrame:
    """line_id, household key and ``labels`` of every valid landed row (replays not removed)."""
    lines = valid_lines(tables.survey_lines(spark, tables_dir).select("line_id", "line"))
    return decode_lines(lines, names=(*HOUSEHOLD, *labels))


def households_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct households interviewed in each period (0 where only blank ids occur).

    A distinct count ignores replays, so no separate deduplication is needed.
    """
    members = _members(spark, tables_dir)
    household = F.when(has_household_id(), F.col("full_household_identifier"))
    return members.groupBy("time_of_interview").agg(F.count_distinct(household).alias("households"))


def household_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of households per size, a size being a household's distinct lines in one period."""
    members = _members(spark, tables_dir).where(has_household_id())
    sizes = members.groupBy(*HOUSEHOLD).agg(F.count_distinct("line_id").alias("persons"))
    return sizes.groupBy("persons").agg(F.count(F.lit(1)).alias("households"))


def _place(label: str, book: dict[int, str]) -> Column:
    """A label's place in its codebook, from 1; 0 for one that is not in it."""
    return F.array_position(F.array(*[F.lit(v) for v in book.values()]), F.col(label)).cast("int")


def _distinct_labels(label: str, book: dict[int, str]) -> Column:
    """Number of distinct labels in a group: each sets one bit of a number, which plain hash
    aggregation can hold."""
    bit = F.call_function("shiftleft", F.lit(1), _place(label, book))
    return F.bit_count(F.bit_or(bit)).cast("bigint")


def household_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households whose members disagree on income band or division."""
    members = _members(spark, tables_dir, "family_income_range", "geo_div").where(has_household_id())
    labels = members.groupBy(*HOUSEHOLD).agg(
        _distinct_labels("family_income_range", FAMILY_INCOME_LABELS).alias("income_labels"),
        _distinct_labels("geo_div", GEO_DIVISION_LABELS).alias("division_labels"),
    )
    return labels.where((F.col("income_labels") > 1) | (F.col("division_labels") > 1))


HOUSEHOLD_LEVEL = ("family_income_range", "geo_div", "household_type", "type_of_housing_unit")


def household_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per household and period: its number of responders and, for each
    household-level answer, the label its members give most often (ties to the smaller
    label), the grain at which households are tabulated.

    Labels travel as one number a line. Each task counts them by household before they are
    dealt out, so few rows are left of any household, however large.
    """
    packed = PackedLabels(HOUSEHOLD_LEVEL)
    members = _members(spark, tables_dir, *HOUSEHOLD_LEVEL).where(has_household_id())
    lines = one_row_per_key(members.select("line_id", *HOUSEHOLD, packed.pack().alias("labels")))
    # Labels are numbered alphabetically, and of the most common numbers the smallest is taken.
    answers = [F.mode(packed.place(F.col("labels"), a), deterministic=True).alias(a) for a in HOUSEHOLD_LEVEL]
    best = lines.groupBy(*HOUSEHOLD).agg(F.count("line_id").alias("persons"), *answers)
    return best.select(*HOUSEHOLD, "persons", *[packed.label(F.col(a), a).alias(a) for a in HOUSEHOLD_LEVEL])


#: Interview periods that can be put in order of time.
DATED = r"\A[0-9]{4}/(0[1-9]|1[0-2])\z"


def income_band_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How households move between income bands from one interview to their next.

    A household's band in a period is the one most of its lines carry (ties to the lowest).
    Lines are counted per band before they are dealt out by household, so no household has
    more rows than periods times bands.
    """
    period, household = HOUSEHOLD
    members = _members(spark, tables_dir, "family_income_range").where(has_household_id())
    members = members.withColumn("band", _place("family_income_range", FAMILY_INCOME_LABELS))
    members = members.where((F.col("band") > 0) & F.col(period).rlike(DATED))
    counts = frequency(members, [*HOUSEHOLD, "band"], count_name="n").repartition(household)
    bands = counts.groupBy(*HOUSEHOLD).agg(F.min(F.struct((-F.col("n")).alias("m"), "band"))["band"].alias("band"))
    later = F.lead("band").over(Window.partitionBy(household).orderBy(period))
    moves = bands.select("band", later.alias("next")).where("next IS NOT NULL").groupBy("band", "next")
    label = lambda c: F.element_at(F.array(*[F.lit(v) for v in FAMILY_INCOME_LABELS.values()]), F.col(c))
    named = moves.agg(F.count("*").alias("moves")).select(
        label("band").alias("from_income_range"), label("next").alias("to_income_range"), "moves"
    )
    return with_share(named, ["from_income_range"], "moves")
