"""Estimates, samples and imputation against exact answers and held-out data."""

import math

from pyspark.sql import functions as F

from linecodex.household_survey import FAMILY_INCOME_LABELS
from linecodex.plans import estimates, records, tabulations
from linecodex.plans.households import has_household_id


def test_distinct_households_within_two_percent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    est = estimates.approx_distinct_households(spark, tables_dir).first()[0]
    decoded = records.decoded_records(spark.read.parquet(f"{tables_dir}/survey_lines.parquet"))
    exact = decoded.where(has_household_id()).select("full_household_identifier").distinct().count()
    assert abs(est - exact) / exact <= 0.02


def test_heavy_groups(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    got = {(r[0], r[1]): r[2] for r in estimates.approx_top_division_race(spark, tables_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in tabulations.count_division_race(spark, tables_dir).collect()}
    total = sum(exact.values())
    for pair, n in exact.items():
        if n >= 0.01 * total:
            assert pair in got, pair
        if n < 0.005 * total:
            assert pair not in got, pair
    for pair, est in got.items():
        assert abs(est - exact[pair]) / exact[pair] <= 0.05


def test_sample_is_a_bernoulli_sample_of_valid_lines(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    sample = estimates.sample_decoded_lines(spark, tables_dir, seed=11)
    valid = records.decoded_records(spark.read.parquet(f"{tables_dir}/survey_lines.parquet"))
    n = valid.count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sample.select("line_id").distinct().count() == k
    assert sample.exceptAll(valid).count() == 0
    again = estimates.sample_decoded_lines(spark, tables_dir, seed=11)
    assert again.exceptAll(sample).count() == 0


def test_imputation_beats_division_mode_on_held_out_lines(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    rows = estimates.income_rows(spark.read.parquet(f"{tables_dir}/survey_lines.parquet"))
    known = rows.where(F.col("family_income_range").isin(*FAMILY_INCOME_LABELS.values()))
    train, held = estimates.holdout_split(known, 0.2, seed=3)
    model = estimates.fit_income_model(train)
    predicted = estimates.impute_income(model, held)
    accuracy = predicted.select(F.avg((F.col("imputed_income_range") == F.col("family_income_range")).cast("double"))).first()[0]

    modes = train.groupBy("geo_div", "family_income_range").count()
    best = modes.orderBy(F.col("count").desc(), "family_income_range").groupBy("geo_div").agg(
        F.first("family_income_range").alias("mode")
    )
    baseline = held.join(best, "geo_div", "left").select(
        F.avg((F.col("mode") == F.col("family_income_range")).cast("double"))
    ).first()[0]
    assert accuracy >= baseline


def test_imputation_covers_every_unknown_line(spark, tiny):
    out = estimates.impute_income_band(spark, tiny)
    bands = set(FAMILY_INCOME_LABELS.values())
    got = out.collect()
    assert all(r["imputed_income_range"] in bands for r in got)
    unknown = tabulations.count_by_income(spark, tiny).where("family_income_range = 'Unknown'").first()[1]
    assert len(got) == unknown == len({r["line_id"] for r in got})
