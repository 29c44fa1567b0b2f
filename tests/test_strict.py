"""Strict decoding: the same rows as the lenient decode on clean data, a named error otherwise."""

import os

import pytest

from lines import base_line, with_fields
from sql_compare import normalized
from linecodex.operators.decode import LineDecoder, decode_lines
from linecodex.plans import records


def test_clean_table_decodes_like_the_lenient_job(spark, tiny, scratch):
    lines = spark.read.parquet(f"{tiny}/survey_lines.parquet").where(LineDecoder("line").is_valid())
    path = os.path.join(scratch, "clean")
    lines.write.parquet(os.path.join(path, "survey_lines.parquet"))
    strict = records.decode_strict(spark, path)
    assert normalized(strict.collect()) == normalized(records.decoded_records(lines).collect())


# The undecodable lines below are made up for the tests.
@pytest.mark.parametrize(
    "bad,message",
    [
        ("", "unreadable integer field type_of_housing_unit: code ''"),
        (with_fields((65, "AB")), "unreadable integer field type_of_interview: code 'AB'"),
        (with_fields((91, ".")), "unreadable integer field geo_div: code '.'"),
    ],
)
def test_any_bad_line_fails_the_job(spark, scratch, bad, message):
    path = os.path.join(scratch, "dirty")
    rows = [(1, 1, 1, base_line(), None), (2, 1, 2, bad, None)]
    spark.createDataFrame(
        rows, "line_id long, file_id long, line_no long, line string, arrived_at timestamp"
    ).write.parquet(os.path.join(path, "survey_lines.parquet"))
    with pytest.raises(Exception, match=message):
        records.decode_strict(spark, path).collect()
    with pytest.raises(Exception, match="unreadable integer field"):
        records.decode_strict(spark, path).count()


def test_strict_write_leaves_nothing_behind(spark, scratch):
    path = os.path.join(scratch, "dirty2")
    rows = [(i, with_fields((39, "AB")) if i == 500 else base_line()) for i in range(1000)]
    spark.createDataFrame(rows, "line_id long, line string").repartition(4).write.parquet(
        os.path.join(path, "survey_lines.parquet")
    )
    target = os.path.join(scratch, "strict_out")
    with pytest.raises(Exception):
        decode_lines(
            spark.read.parquet(os.path.join(path, "survey_lines.parquet")).where(LineDecoder("line").require_valid()),
            strict=True,
        ).write.parquet(target)
    written = [f for _, _, files in os.walk(target) for f in files if f.endswith(".parquet")] if os.path.exists(target) else []
    assert written == []
