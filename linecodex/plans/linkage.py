"""Find the household of responders whose household id was left blank.

Members of a household are listed next to each other and give the same household-level answers.
So a line without id is compared with the nearest lines with an id before and after it in its
delivery and interview period. How much each answer counts is learned from neighbours whose ids
are known: how often it agrees within a household, and how often between two households.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..household_survey import BLANK_HOUSEHOLD_ID, LABEL_ORDER
from ..operators.decode import decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..session import materialize
from ..sources import tables

PERIOD, HOUSEHOLD_ID = "time_of_interview", "full_household_identifier"
#: Answers that members of a household share; race is a person's own.
SHARED = tuple(label for label in LABEL_ORDER if label != "race")
#: A household is named if it is at least this likely the right one.
LIKELY = 0.9


def _neighbours(lines: DataFrame) -> DataFrame:
    """Distinct valid lines of known deliveries, each with its nearest neighbours that have an id."""
    raw = one_row_per_key(valid_lines(lines.select("line_id", "file_id", "line_no", "line")).where("file_id IS NOT NULL"))
    rows = decode_lines(raw, keys=("line_id", "file_id", "line_no"), names=(PERIOD, HOUSEHOLD_ID, *SHARED))
    named = F.when(F.col(HOUSEHOLD_ID) != BLANK_HOUSEHOLD_ID, F.struct(HOUSEHOLD_ID, *SHARED))
    listed = Window.partitionBy("file_id", PERIOD)
    # Looking ahead is looking back in the opposite order, which reads each line once.
    order = {"before": [F.col("line_no"), F.col("line_id")], "after": [F.desc("line_no"), F.desc("line_id")]}
    nearest = {
        side: F.last(named, ignorenulls=True).over(listed.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1))
        for side, by in order.items()
    }
    return rows.withColumns(nearest)


def _learned_odds(rows: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Log-odds that neighbours are of one household, and what each answer adds if it agrees or differs."""
    pairs = rows.where((F.col(HOUSEHOLD_ID) != BLANK_HOUSEHOLD_ID) & F.col("before").isNotNull())
    same = F.col(HOUSEHOLD_ID) == F.col(f"before.{HOUSEHOLD_ID}")
    agrees = [F.count_if(kind & (F.col(a) == F.col(f"before.{a}"))) for a in SHARED for kind in (same, ~same)]
    together, apart, *found = pairs.agg(F.count_if(same), F.count_if(~same), *agrees).first()
    odds = {}
    for answer, within, between in zip(SHARED, found[::2], found[1::2]):
        m, u = (within + 1) / (together + 2), (between + 1) / (apart + 2)
        odds[answer] = (math.log(m / u), math.log((1 - m) / (1 - u)))
    return math.log((together + 1) / (apart + 1)), odds


def restored_household_ids(lines: DataFrame) -> DataFrame:
    """(line_id, time_of_interview, restored_identifier) of every valid line with a blank id."""
    rows = materialize(_neighbours(lines))
    start, odds = _learned_odds(rows)

    def candidate(side: str) -> Column:
        score = F.lit(start)
        for answer, (agrees, differs) in odds.items():
            score = score + F.when(F.col(answer) == F.col(f"{side}.{answer}"), agrees).otherwise(differs)
        return F.when(F.col(side).isNotNull(), F.struct(score.alias("score"), F.col(f"{side}.{HOUSEHOLD_ID}").alias("id")))

    best = F.greatest(candidate("before"), candidate("after"))
    restored = rows.where(F.col(HOUSEHOLD_ID) == BLANK_HOUSEHOLD_ID).withColumn("best", best)
    likely = F.when(F.col("best.score") >= math.log(LIKELY / (1 - LIKELY)), F.col("best.id"))
    restored = restored.select("line_id", PERIOD, likely.alias("restored_identifier"))
    # Without its delivery a line has no neighbours.
    lost = valid_lines(lines.where("file_id IS NULL").select("line_id", "line"))
    lost = one_row_per_key(decode_lines(lost, names=(PERIOD, HOUSEHOLD_ID))).where(F.col(HOUSEHOLD_ID) == BLANK_HOUSEHOLD_ID)
    return restored.unionByName(lost.select("line_id", PERIOD, F.lit(None).cast("string").alias("restored_identifier")))


def restore_household_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The household that each responder with a blank household id most likely belongs to."""
    return restored_household_ids(tables.survey_lines(spark, tables_dir))
