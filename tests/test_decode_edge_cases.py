"""Field cutting, filling, stripping and the three decode rules on hand-made lines."""

import pytest
from pyspark.sql import functions as F

from lines import base_line, with_fields
from linecodex.operators.decode import LineDecoder

B = base_line()

# (change to the base line, column, expected value)
CASES = [
    (B, "full_household_identifier", "00000000001234506789"),
    (B, "family_income_range_code", "09"),
    (B, "family_income_range", "30,000 TO 34,999"),
    (B, "race", "White Only"),
    (with_fields((16, " 3")), "time_of_interview", "2017/03"),
    (with_fields((16, "99")), "time_of_interview", "2017/99"),
    (with_fields((39, "1 ")), "family_income_range", "35,000 TO 39,999"),
    (with_fields((39, "  ")), "family_income_range", "Unknown"),
    (with_fields((39, "-1")), "family_income_range", "Unknown"),
    (with_fields((39, "+1")), "family_income_range", "LESS THAN $5,000"),
    (with_fields((39, "\t1")), "family_income_range_code", "1"),
    (with_fields((39, "AB")), "geo_div", "SOUTH ATLANTIC"),
    (with_fields((31, "  ")), "type_of_housing_unit", "OTHER UNIT"),
    (with_fields((61, "  ")), "household_type", "NON-INTERVIEW HOUSEHOLD"),
    (with_fields((65, "  ")), "type_of_interview", "NONINTERVIEW/INDETERMINATE"),
    (with_fields((24, "  1")), "final_survey_outcome", "FULLY COMPLETE CATI INTERVIEW"),
    (with_fields((24, " -1")), "final_survey_outcome", "Unknown"),
    (with_fields((24, "\t01")), "final_survey_outcome", "Invalid Format"),
    (with_fields((24, "006")), "final_survey_outcome", "LF COMPLETE, SUPPLEMENT DK ITEMS INCOMPLETE AT CLOSEOUT–ASEC ONLY"),
    (with_fields((24, "248")), "final_survey_outcome", "OTHER - SPECIFY"),
    (with_fields((139, "+1")), "race", "Unknown"),
    (with_fields((139, "AB")), "race", "Unknown"),
    (with_fields((139, "1 ")), "race", "Black-AI"),
    (B[:25], "final_survey_outcome", "Invalid Format"),
    (B[:31], "type_of_housing_unit", "OTHER UNIT"),
    (B[:72], "full_household_identifier", "00000000001234506"),
    (B[:91], "race", "Unknown"),
    ("", "time_of_interview", "/"),
    ("", "race_code", ""),
    (with_fields((39, "　")), "family_income_range_code", "9"),
    (B + "\r", "race_code", "01"),
    (with_fields((100, "é")), "race", "White Only"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "line_id long, line string")
    d = LineDecoder("line")
    rows = df.select("line_id", *d.columns()).collect()
    return {r["line_id"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(decoded, i):
    _, column, expected = CASES[i]
    assert decoded[i][column] == expected


# (change, whether valid, reason)
VALIDITY = [
    (B, True, None),
    (with_fields((39, "AB")), False, "family_income_range"),
    (with_fields((39, "1.")), False, "family_income_range"),
    (with_fields((31, "X "), (39, "AB")), False, "type_of_housing_unit"),
    (B[:90], False, "geo_div"),
    ("", False, "type_of_housing_unit"),
    (" " * 140, True, None),
    (with_fields((33, "+1"), (35, "-1"), (65, "01")), True, None),
    (with_fields((91, ".")), False, "geo_div"),
    (with_fields((61, "٣")), False, "household_type"),
]


def test_validity_and_reason(spark):
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(VALIDITY)], "line_id long, line string")
    d = LineDecoder("line")
    got = {
        r["line_id"]: (r["valid"], r["reason"])
        for r in df.select("line_id", d.is_valid().alias("valid"), d.invalid_reason().alias("reason")).collect()
    }
    for i, (_, valid, reason) in enumerate(VALIDITY):
        assert got[i] == (valid, reason), i


def test_zero_fill_keeps_length_and_other_characters(spark):
    line = "a b\tc\r é"
    df = spark.createDataFrame([(1, line)], "line_id long, line string")
    out = df.select(LineDecoder("line").cleaned_data().alias("c")).first()["c"]
    assert out == "a0b\tc\r0é" and len(out) == len(line)


def test_strict_label_names_field_and_code(spark):
    df = spark.createDataFrame([(1, with_fields((39, "AB")))], "line_id long, line string")
    with pytest.raises(Exception, match="family_income_range: code 'AB'"):
        df.select(LineDecoder("line").label("family_income_range", strict=True)).collect()


def test_no_label_is_null_on_valid_lines(spark):
    lines = [(i, c[0]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(lines, "line_id long, line string")
    d = LineDecoder("line")
    valid = df.where(d.is_valid()).select(*d.columns())
    nulls = valid.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in valid.columns]).first()
    assert all(v == 0 for v in nulls)
