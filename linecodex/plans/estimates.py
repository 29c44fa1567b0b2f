"""Cheap estimates, samples and imputation over decoded responders."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..household_survey import FAMILY_INCOME_LABELS
from ..layout import UNKNOWN
from ..operators.decode import decode_lines, valid_lines
from ..operators.impute import Step, fit_modes, predict_modes
from ..operators.sampling import bernoulli_by_key, hash_sample
from ..session import materialize
from ..sources import tables
from .households import has_household_id

#: Household ids are split by hash into this many disjoint groups, each sketched separately.
HOUSEHOLD_BUCKETS = 64
#: Relative standard deviation of each group's sketch; the sum of 64 independent estimates
#: has about an eighth of it, 0.5%.
HOUSEHOLD_BUCKET_RSD = 0.04
#: The heavy-group estimate splits each group's lines by hash into so many parts, and sketches
#: each with this relative standard deviation; their sum has a quarter of it, 1%.
GROUP_PARTS, GROUP_RSD = 16, 0.04


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_lines(tables.survey_lines(spark, tables_dir).select("line_id", "line"))


def approx_distinct_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct household identifiers (blank id left out).

    Identifiers are split by hash into disjoint groups, one small sketch per group and task;
    only sketches are shuffled, and they are merged by as many tasks as there are groups
    rather than all by one. The group estimates add up, and their independent errors
    largely cancel.
    """
    rows = decode_lines(_valid(spark, tables_dir), names=("full_household_identifier",))
    household = F.col("full_household_identifier")
    groups = rows.where(has_household_id()).groupBy(
        F.pmod(F.xxhash64(household), F.lit(HOUSEHOLD_BUCKETS)).alias("bucket")
    ).agg(F.approx_count_distinct(household, HOUSEHOLD_BUCKET_RSD).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("households_estimate"))


def approx_top_division_race(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01, slack: float = 0.25
) -> DataFrame:
    """Heavy (division, race) groups and estimated sizes in one pass without deduplication.

    Each group's size is estimated from sketches of its distinct line_ids, so replays need no
    shuffle of line_ids. A group's lines are split by hash, so that several tasks merge the
    sketches of a large group; the estimates of its parts add up, as do those of all groups.
    Groups whose estimate reaches ``(1 - slack) * min_share`` of the total are reported.
    """
    rows = decode_lines(_valid(spark, tables_dir), names=("geo_div", "race"))
    part = F.pmod(F.xxhash64("line_id"), F.lit(GROUP_PARTS)).alias("part")
    parts = rows.groupBy("geo_div", "race", part).agg(F.approx_count_distinct("line_id", GROUP_RSD).alias("n"))
    sizes = parts.groupBy("geo_div", "race").agg(F.sum("n").cast("double").alias("responder_count_estimate"))
    # The grouped table is bounded by the codebooks (at most 10 x 27 rows): one window is cheap.
    total = F.sum("responder_count_estimate").over(Window.partitionBy(F.lit(0)))
    with_total = sizes.withColumn("_total", total)
    heavy = F.col("responder_count_estimate") >= F.lit((1.0 - slack) * min_share) * F.col("_total")
    return with_total.where(heavy).drop("_total")


def sample_decoded_lines(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Each distinct valid line kept with probability ``fraction``, decoded.

    The keep/drop decision is a hash of line_id and ``seed`` (drawn once per call when not
    given), so replayed copies agree and only sampled rows are deduplicated.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    return decode_lines(hash_sample(_valid(spark, tables_dir), "line_id", fraction, seed))


# --- income band imputation -------------------------------------------------------------------

INCOME = "family_income_range"
BANDS = tuple(FAMILY_INCOME_LABELS.values())
IMPUTE_FEATURES = (
    "time_of_interview",
    "full_household_identifier",
    "geo_div",
    "household_type",
    "type_of_housing_unit",
    "race",
    "type_of_interview",
)
#: The ladder: household first, then cells of answers, coarser at each step.
IMPUTE_STEPS = (
    Step(("household_key",)),
    Step(("geo_div", "household_type", "type_of_housing_unit"), min_support=20),
    Step(("geo_div", "household_type"), min_support=20),
    Step(("geo_div",)),
)


def income_rows(lines: DataFrame) -> DataFrame:
    """Distinct valid lines with their income band and the answers the imputation reads."""
    rows = decode_lines(valid_lines(lines.select("line_id", "line")), names=(*IMPUTE_FEATURES, INCOME)).distinct()
    household = F.when(
        has_household_id(), F.concat_ws("|", "time_of_interview", "full_household_identifier")
    )
    return rows.withColumn("household_key", household)


def fit_income_model(train: DataFrame):
    """Fit the imputation ladder on rows whose band is one of the codebook bands."""
    return fit_modes(train, INCOME, IMPUTE_STEPS)


def impute_income(model, rows: DataFrame, out: str = "imputed_income_range") -> DataFrame:
    return predict_modes(model, rows, out=out)


def impute_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A likely income band for each valid line whose band is Unknown.

    Learned from lines with a known band: the band of other members of the same household
    when there are any, else the most common band of similar households.
    """
    # Fitting reads these rows once per ladder step and size check; a reliable checkpoint in
    # the shared folder computes the decode and replay removal once and cuts the lineage.
    rows = materialize(income_rows(tables.survey_lines(spark, tables_dir)))
    known = rows.where(F.col(INCOME).isin(*BANDS))
    unknown = rows.where(F.col(INCOME) == F.lit(UNKNOWN))
    return impute_income(fit_income_model(known), unknown).select("line_id", "imputed_income_range")


def holdout_split(rows: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split rows by a hash of line_id into (train, held out)."""
    held = bernoulli_by_key(F.col("line_id"), fraction, seed)
    return rows.where(~held), rows.where(held)
