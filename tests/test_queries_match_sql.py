"""Every job with a plain SQL statement of its result gives the same rows as DuckDB,
on the smallest tables and on the small copy full of nulls, replays and odd keys."""

import pytest

from sql_compare import diff
from linecodex.plans import duckdb_sql as sql
from linecodex.plans import households, manifest, quality, records, release, tabulations
from linecodex.streaming import jobs as streams

PAIRS = [
    (records.decode_survey_lines, sql.DECODE_SURVEY_LINES_SQL),
    (records.quarantine_invalid_lines, sql.QUARANTINE_INVALID_LINES_SQL),
    (tabulations.count_by_income, sql.COUNT_BY_INCOME_SQL),
    (tabulations.top_division_race, sql.TOP_DIVISION_RACE_SQL),
    (tabulations.phone_elsewhere_accepted, sql.PHONE_ELSEWHERE_ACCEPTED_SQL),
    (tabulations.phone_access_declined, sql.PHONE_ACCESS_DECLINED_SQL),
    (tabulations.survey_report, sql.SURVEY_REPORT_SQL),
    (records.load_monthly_decoded, sql.LOAD_MONTHLY_DECODED_SQL),
    (streams.stream_decode_survey_lines, sql.DECODE_SURVEY_LINES_SQL),
    (records.zero_fill, sql.ZERO_FILL_SQL),
    (records.slice_fields, sql.SLICE_FIELDS_SQL),
    (records.household_identifier, sql.HOUSEHOLD_IDENTIFIER_SQL),
    (records.interview_period, sql.INTERVIEW_PERIOD_SQL),
    (records.raw_codes, sql.RAW_CODES_SQL),
    (records.labels_only, sql.LABELS_ONLY_SQL),
    (records.decoded_view_sql, sql.DECODE_SURVEY_LINES_SQL),
    (records.filter_phone_elsewhere_accepted, sql.FILTER_PHONE_ELSEWHERE_ACCEPTED_SQL),
    (records.filter_phone_access_declined, sql.FILTER_PHONE_ACCESS_DECLINED_SQL),
    (records.decode_outcome, sql.DECODE_OUTCOME_SQL),
    (records.decode_housing_unit, sql.DECODE_HOUSING_UNIT_SQL),
    (records.decode_household_type, sql.DECODE_HOUSEHOLD_TYPE_SQL),
    (records.decode_phone_home, sql.DECODE_PHONE_HOME_SQL),
    (records.decode_phone_elsewhere, sql.DECODE_PHONE_ELSEWHERE_SQL),
    (records.decode_phone_accepted, sql.DECODE_PHONE_ACCEPTED_SQL),
    (records.decode_interview_type, sql.DECODE_INTERVIEW_TYPE_SQL),
    (records.decode_income, sql.DECODE_INCOME_SQL),
    (records.decode_division, sql.DECODE_DIVISION_SQL),
    (records.decode_race, sql.DECODE_RACE_SQL),
    (tabulations.count_by_outcome, sql.COUNT_BY_OUTCOME_SQL),
    (tabulations.count_by_housing_unit, sql.COUNT_BY_HOUSING_UNIT_SQL),
    (tabulations.count_by_household_type, sql.COUNT_BY_HOUSEHOLD_TYPE_SQL),
    (tabulations.count_by_interview_type, sql.COUNT_BY_INTERVIEW_TYPE_SQL),
    (tabulations.count_by_division, sql.COUNT_BY_DIVISION_SQL),
    (tabulations.count_by_race, sql.COUNT_BY_RACE_SQL),
    (tabulations.count_by_interview_period, sql.COUNT_BY_INTERVIEW_PERIOD_SQL),
    (tabulations.count_division_race, sql.COUNT_DIVISION_RACE_SQL),
    (tabulations.telephone_crosstab, sql.TELEPHONE_CROSSTAB_SQL),
    (tabulations.income_share_by_division, sql.INCOME_SHARE_BY_DIVISION_SQL),
    (tabulations.top_race_per_division, sql.TOP_RACE_PER_DIVISION_SQL),
    (tabulations.outcome_by_period, sql.OUTCOME_BY_PERIOD_SQL),
    (tabulations.response_by_period, sql.RESPONSE_BY_PERIOD_SQL),
    (households.households_per_period, sql.HOUSEHOLDS_PER_PERIOD_SQL),
    (households.household_size_distribution, sql.HOUSEHOLD_SIZE_DISTRIBUTION_SQL),
    (households.household_conflicts, sql.HOUSEHOLD_CONFLICTS_SQL),
    (households.household_answers, sql.HOUSEHOLD_ANSWERS_SQL),
    (households.income_band_moves, sql.INCOME_BAND_MOVES_SQL),
    (release.anonymous_extract, sql.ANONYMOUS_EXTRACT_SQL),
    (manifest.code_drift_by_month, sql.CODE_DRIFT_BY_MONTH_SQL),
    (manifest.restore_file_ids, sql.RESTORE_FILE_IDS_SQL),
    (manifest.count_by_survey_month, sql.COUNT_BY_SURVEY_MONTH_SQL),
    (manifest.income_by_survey_month, sql.INCOME_BY_SURVEY_MONTH_SQL),
    (quality.unmapped_codes_report, sql.UNMAPPED_CODES_REPORT_SQL),
    (quality.replayed_rows, sql.REPLAYED_ROWS_SQL),
    (quality.repeated_line_texts, sql.REPEATED_LINE_TEXTS_SQL),
    (quality.line_length_profile, sql.LINE_LENGTH_PROFILE_SQL),
    (quality.period_mismatch_lines, sql.PERIOD_MISMATCH_LINES_SQL),
    (quality.lines_per_file, sql.LINES_PER_FILE_SQL),
    (quality.late_arrivals_by_file, sql.LATE_ARRIVALS_BY_FILE_SQL),
    (streams.stream_count_by_income, sql.COUNT_BY_INCOME_SQL),
    (streams.stream_phone_counts, sql.STREAM_PHONE_COUNTS_SQL),
    (streams.stream_landing_rate, sql.STREAM_LANDING_RATE_SQL),
    (streams.stream_announce_households, sql.STREAM_ANNOUNCE_HOUSEHOLDS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_job_matches_sql(spark, data_root, dataset, job, statement):
    tables_dir = f"{data_root}/{dataset}"
    problem = diff(job(spark, tables_dir), tables_dir, statement)
    assert problem is None, problem
