"""Field cutting and the readability test against plain Python on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecodex.functions.codes import is_readable_integer, is_readable_raw_integer
from linecodex.functions.text import field_code, slice_chars, strip_whitespace

# Digits, signs, letters, dots, every kind of whitespace and some non-ASCII letters.
ALPHABET = "0123456789+-.AB X\t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x01\x7f\x85\xa0 　é—"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=200, max_size=200)


def python_code(text: str, position: int, width: int) -> str:
    return text[position - 1 : position - 1 + width].replace(" ", "0").strip()


def python_readable(code: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", code) is not None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(texts)
def test_codes_and_readability_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select(
        "i",
        field_code(F.col("t"), 2, 3).alias("code"),
        strip_whitespace(F.col("t")).alias("stripped"),
        is_readable_raw_integer(slice_chars(F.col("t"), 2, 3)).alias("raw_ok"),
        is_readable_integer(field_code(F.col("t"), 2, 3)).alias("code_ok"),
    ).collect()
    for r in rows:
        text = values[r["i"]]
        code = python_code(text, 2, 3)
        assert r["code"] == code, repr(text)
        assert r["stripped"] == text.strip(), repr(text)
        assert r["raw_ok"] == python_readable(code) == r["code_ok"], repr(text)


LINE_ALPHABET = "0123456789+-.AB \t\r\x1c\x1f\x85\xa0　é"
lines_text = st.lists(st.text(alphabet=LINE_ALPHABET, min_size=0, max_size=150), min_size=100, max_size=100)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(lines_text)
def test_labels_equal_labels_of_stripped_codes(spark, values):
    from linecodex import household_survey as hs
    from linecodex.functions.codes import label_for
    from linecodex.operators.decode import LineDecoder

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, line string")
    d = LineDecoder("line")
    fast = [d.label(name).alias(name) for name in hs.LABEL_ORDER]
    slow = [
        label_for(d.code(name), hs.LAYOUT[name], readable=d.readable(name) if hs.LAYOUT[name].integer_rule else None)
        .alias("slow_" + name)
        for name in hs.LABEL_ORDER
    ]
    for r in df.select("i", *fast, *slow).collect():
        for name in hs.LABEL_ORDER:
            assert r[name] == r["slow_" + name], (name, repr(values[r["i"]]))
