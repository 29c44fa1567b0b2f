"""Counting jobs over decoded responders: frequency tables, cross-tabs, top-k and the report.

A responder is a distinct valid line_id. Every job decodes only the labels it groups by,
on the landed rows, and counts distinct line_ids, so replays never count twice and the
only rows crossing the network are (labels, line_id) pairs, which the first aggregation
collapses map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import decode_lines, valid_lines
from ..operators.tabulate import (
    RESPONDER_COUNT,
    all_equal,
    any_of,
    count_where,
    frequency,
    marginal,
    top_k,
    top_k_per_group,
    with_share,
)
from ..sources import tables


def responders(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """line_id and decoded columns ``names`` of every valid landed row (replays not removed)."""
    return decode_lines(valid_lines(lines.select("line_id", "line")), names=names)


def _responders(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    return responders(tables.survey_lines(spark, tables_dir), names)


PHONE_ELSEWHERE_ACCEPTED = dict(
    has_telephone="NO", has_telephone_reachable="YES", is_telephone_acceptable="YES"
)
PHONE_LABELS = ("has_telephone", "has_telephone_reachable", "is_telephone_acceptable")


def phone_elsewhere_accepted_condition():
    """No telephone at home, one reachable elsewhere, telephone interview accepted."""
    return all_equal(**PHONE_ELSEWHERE_ACCEPTED)


def phone_access_declined_condition():
    """Telephone interview not accepted, and a telephone at home or elsewhere (counted once)."""
    return all_equal(is_telephone_acceptable="NO") & any_of(
        all_equal(has_telephone="YES"), all_equal(has_telephone_reachable="YES")
    )


# --- one-way tables -------------------------------------------------------------------------


def count_by(spark: SparkSession, tables_dir: str, label: str, count_name: str = RESPONDER_COUNT) -> DataFrame:
    """Responders per value of one decoded column; every value that occurs, 'Unknown' included."""
    return frequency(_responders(spark, tables_dir, label), [label], count_name=count_name)


def count_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per family income band."""
    return count_by(spark, tables_dir, "family_income_range", count_name="responders_count")


def count_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per final survey outcome label."""
    return count_by(spark, tables_dir, "final_survey_outcome")


def count_by_housing_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per housing unit type."""
    return count_by(spark, tables_dir, "type_of_housing_unit")


def count_by_household_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per household type."""
    return count_by(spark, tables_dir, "household_type")


def count_by_interview_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per interview type."""
    return count_by(spark, tables_dir, "type_of_interview")


def count_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per geographic division."""
    return count_by(spark, tables_dir, "geo_div")


def count_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per race label."""
    return count_by(spark, tables_dir, "race")


def count_by_interview_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per interview period text, odd periods included."""
    return count_by(spark, tables_dir, "time_of_interview")


# --- filtered counts ------------------------------------------------------------------------


def phone_elsewhere_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: responders without a home phone, reachable elsewhere, accepting a phone interview."""
    rows = _responders(spark, tables_dir, *PHONE_LABELS)
    return count_where(rows, phone_elsewhere_accepted_condition())


def phone_access_declined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: responders with telephone access who declined a telephone interview."""
    rows = _responders(spark, tables_dir, *PHONE_LABELS)
    return count_where(rows, phone_access_declined_condition())


# --- two- and three-way tables --------------------------------------------------------------


def count_division_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per (geographic division, race), every pair that occurs."""
    return frequency(_responders(spark, tables_dir, "geo_div", "race"), ["geo_div", "race"])


def top_division_race(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest (division, race) groups; ties by division, then race, ascending."""
    return top_k(count_division_race(spark, tables_dir), RESPONDER_COUNT, ["geo_div", "race"], k)


def telephone_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders by telephone at home x elsewhere x interview accepted."""
    return frequency(_responders(spark, tables_dir, *PHONE_LABELS), list(PHONE_LABELS))


def income_share_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income band distribution within each division, as counts and shares of the division."""
    counts = frequency(
        _responders(spark, tables_dir, "geo_div", "family_income_range"),
        ["geo_div", "family_income_range"],
    )
    return with_share(counts, ["geo_div"], RESPONDER_COUNT)


def top_race_per_division(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most common races of each division, ranked 1..k (ties by race ascending)."""
    counts = count_division_race(spark, tables_dir)
    ranked = top_k_per_group(counts, ["geo_div"], RESPONDER_COUNT, ["race"], k)
    return ranked.select("geo_div", "race", RESPONDER_COUNT, F.col("rank").cast("int"))


def outcome_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per (interview period, final outcome), to follow response over time."""
    rows = _responders(spark, tables_dir, "time_of_interview", "final_survey_outcome")
    return frequency(rows, ["time_of_interview", "final_survey_outcome"])


#: Outcome codes of a completed interview: complete, labor force part complete, or a partial
#: interview that suffices.
COMPLETED_OUTCOMES = ("001", "003", "005", "006", "201", "203", "204", "205")


def response_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed interviews per interview period, to follow response rates."""
    keys = ["time_of_interview", "final_survey_outcome_code"]
    counts = frequency(_responders(spark, tables_dir, *keys), keys)
    completed = F.when(F.col(keys[1]).isin(*COMPLETED_OUTCOMES), F.col(RESPONDER_COUNT)).otherwise(0)
    found = counts.groupBy(keys[0]).agg(
        F.sum(RESPONDER_COUNT).alias(RESPONDER_COUNT), F.sum(completed).alias("completed_count")
    )
    return found.withColumn("completed_share", F.col("completed_count") / F.col(RESPONDER_COUNT))


# --- the standard report ----------------------------------------------------------------------

REPORT_LABELS = ("family_income_range", "geo_div", "race", *PHONE_LABELS)


def report_cells(lines: DataFrame) -> DataFrame:
    """Responders per combination of the six labels the four standard answers read.

    The cell table is bounded by the codebooks (at most 17 x 10 x 27 x 3 x 3 x 3 cells)
    whatever the data size, and every answer is a sum over it. The landed lines are
    therefore scanned and shuffled once for the whole report.
    """
    return frequency(responders(lines, REPORT_LABELS), list(REPORT_LABELS))


def survey_report_from_cells(cells: DataFrame, k: int = 10) -> DataFrame:
    """The four standard answers as one long table (question, label_1, label_2, responder_count)."""
    null = F.lit(None).cast("string")
    q1 = marginal(cells, ["family_income_range"]).select(
        F.lit("q1").alias("question"),
        F.col("family_income_range").alias("label_1"),
        null.alias("label_2"),
        RESPONDER_COUNT,
    )
    q2 = top_k(marginal(cells, ["geo_div", "race"]), RESPONDER_COUNT, ["geo_div", "race"], k).select(
        F.lit("q2").alias("question"),
        F.col("geo_div").alias("label_1"),
        F.col("race").alias("label_2"),
        RESPONDER_COUNT,
    )

    def single(question: str, condition) -> DataFrame:
        # A conditional sum rather than a filter: a filter on the cell keys would be pushed
        # below the cell aggregation and keep the branches from sharing its exchange.
        total = cells.agg(
            F.coalesce(F.sum(F.when(condition, F.col(RESPONDER_COUNT)).otherwise(0)), F.lit(0))
            .cast("bigint")
            .alias(RESPONDER_COUNT)
        )
        return total.select(
            F.lit(question).alias("question"), null.alias("label_1"), null.alias("label_2"), RESPONDER_COUNT
        )

    q3 = single("q3", phone_elsewhere_accepted_condition())
    q4 = single("q4", phone_access_declined_condition())
    return q1.unionByName(q2).unionByName(q3).unionByName(q4)


def survey_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four standard answers of one run together: income bands, top division/race
    groups, and the two telephone counts."""
    return survey_report_from_cells(report_cells(tables.survey_lines(spark, tables_dir)))
