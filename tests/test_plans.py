"""Physical plans: native expressions only, pruned scans, one aggregation shuffle, and a
single scan for the whole report."""

from linecodex.plans import records, tabulations


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_run_without_python(spark, tiny):
    for df in (tabulations.count_by_income(spark, tiny), records.decoded_records(spark.read.parquet(f"{tiny}/survey_lines.parquet"))):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "ExistingRDD" not in text


def test_scan_reads_only_the_columns_it_needs(spark, tiny):
    df = tabulations.count_by_income(spark, tiny)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text[text.find("Final Plan") : text.find("Initial Plan")]


def test_report_scans_the_lines_once(spark, tiny):
    text = final_plan(tabulations.survey_report(spark, tiny))
    assert text.count("FileScan parquet") == 1
    assert "ReusedExchange" in text


def test_replays_collapse_before_the_shuffle(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet")
    text = final_plan(records.decoded_records(lines))
    below_exchange = text[text.find("Exchange hashpartitioning") :]
    assert "HashAggregate" in below_exchange and "SortAggregate" not in text


def test_manifest_is_broadcast_after_a_size_check(spark, tiny):
    from linecodex.plans import quality

    text = final_plan(quality.period_mismatch_lines(spark, tiny))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
