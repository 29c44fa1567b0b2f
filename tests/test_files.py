"""Whole files as bytes and record files on disk: line endings, encodings, empty input."""

import os

from pyspark.sql import functions as F

from lines import base_line, with_fields
from linecodex.plans.raw import run_decode_files, scan_raw_files
from linecodex.sources.raw_files import file_lines
from linecodex.sources.text_files import read_records


def brute_force_lines(body: bytes) -> list[str]:
    """Brute-force splitting in plain Python: one U+FFFD per invalid byte."""
    text = body.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    if text == "":
        return []
    parts, current, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch in "\r\n":
            parts.append("".join(current))
            current = []
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        else:
            current.append(ch)
        i += 1
    if current or not text.endswith(("\r", "\n")):
        parts.append("".join(current))
    return parts


REC1 = base_line()
REC2 = with_fields((39, "16"))
# File bodies made up for the tests, some deliberately corrupted (stray bytes, mixed endings).
BODIES = {
    1: (REC1 + "\n" + REC2 + "\n").encode(),
    2: (REC1 + "\r\n" + REC2).encode(),
    3: (REC1 + "\r" + "\r" + REC2 + "\r").encode(),
    4: b"\xef\xbb\xbf" + (REC1 + "\n").encode(),
    5: b"",
    6: REC1[:50].encode() + b"\xe9" + REC1[51:].encode() + b"\n",
    7: (REC1 + "9" * 860 + "\n\n").encode(),
    8: "é".encode() + REC1[1:].encode(),
}


def _files(spark):
    return spark.createDataFrame(sorted(BODIES.items()), "raw_file_id long, body binary")


def test_split_matches_brute_force(spark):
    got = {}
    for r in file_lines(_files(spark)).collect():
        got.setdefault(r["raw_file_id"], {})[r["line_no"]] = r["line"]
    for file_id, body in BODIES.items():
        expected = brute_force_lines(body)
        lines = got.get(file_id, {})
        assert [lines[i] for i in sorted(lines)] == expected, file_id
        assert sorted(lines) == list(range(1, len(expected) + 1))


def test_invalid_byte_keeps_offsets(spark):
    rows = file_lines(_files(spark)).where("raw_file_id = 6").collect()
    assert len(rows[0]["line"]) == 140 and rows[0]["line"][50] == "�"


def test_decode_files_writes_decoded_and_quarantine(spark, scratch):
    out = run_decode_files(_files(spark), os.path.join(scratch, "raw"))
    decoded = spark.read.parquet(out.decoded)
    quarantine = spark.read.parquet(out.quarantine)
    total = file_lines(_files(spark)).count()
    assert decoded.count() + quarantine.count() == total
    assert quarantine.where("line = ''").count() == 2
    assert set(quarantine.select("reason").distinct().toPandas()["reason"]) == {"type_of_housing_unit"}
    incomes = {r[0] for r in decoded.select("family_income_range").collect()}
    assert incomes == {"30,000 TO 34,999", "150,000 OR MORE"}


def test_scan_raw_files_on_landed_tables(spark, odd):
    rows = scan_raw_files(spark, odd).collect()
    bodies = {r["raw_file_id"]: r["body"] for r in spark.read.parquet(f"{odd}/raw_files.parquet").collect()}
    got = {}
    for r in rows:
        got.setdefault(r["raw_file_id"], []).append((r["line_no"], r["line"]))
    for file_id, body in bodies.items():
        expected = brute_force_lines(bytes(body))
        assert [line for _, line in sorted(got.get(file_id, []))] == expected


def test_read_records_from_disk(spark, scratch):
    path = os.path.join(scratch, "records")
    os.makedirs(path)
    with open(os.path.join(path, "a.dat"), "wb") as f:
        f.write(b"\xef\xbb\xbf" + (REC1 + "\r\n" + "\r\n" + REC2).encode())
    with open(os.path.join(path, "b.dat"), "wb") as f:
        f.write(REC1[:50].encode() + b"\xe9" + REC1[51:].encode() + b"\r")
    lines = [r["line"] for r in read_records(spark, path).collect()]
    assert sorted(lines, key=len) == sorted([REC1, "", REC2, REC1[:50] + "�" + REC1[51:]], key=len)
    assert all(len(x) in (0, 140) for x in lines)


def test_empty_record_file_gives_zero_counts(spark, scratch):
    from linecodex.operators.decode import decode_lines, valid_lines
    from linecodex.operators.tabulate import count_where
    from linecodex.plans.tabulations import PHONE_LABELS, phone_elsewhere_accepted_condition

    path = os.path.join(scratch, "empty")
    os.makedirs(path)
    open(os.path.join(path, "e.dat"), "wb").close()
    lines = read_records(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    rows = decode_lines(valid_lines(lines), names=PHONE_LABELS)
    assert count_where(rows, phone_elsewhere_accepted_condition()).first()[0] == 0


def test_decode_raw_files_matches_decoding_python_split_lines(spark, odd, scratch):
    from linecodex.operators.decode import decode_lines, valid_lines
    from sql_compare import normalized

    files = spark.read.parquet(f"{odd}/raw_files.parquet")
    out = run_decode_files(files, os.path.join(scratch, "odd_raw"))
    got = spark.read.parquet(out.decoded)
    split = [
        (r["raw_file_id"], i + 1, line)
        for r in files.collect()
        for i, line in enumerate(brute_force_lines(bytes(r["body"])))
    ]
    lines = spark.createDataFrame(split, "raw_file_id long, line_no long, line string")
    expected = decode_lines(valid_lines(lines), keys=("raw_file_id", "line_no"))
    assert normalized(got.select(*expected.columns).collect()) == normalized(expected.collect())
    assert got.count() + spark.read.parquet(out.quarantine).count() == len(split)


def test_each_stray_byte_takes_one_position(spark):
    # Bytes corrupted on purpose: sequences cut short, overlong and surrogate forms.
    bodies = [
        (1, b"a\xe2\x82b", ["a\ufffd\ufffdb"]),
        (2, b"\xf0\x9f\x98", ["\ufffd" * 3]),
        (3, b"\xed\xa0\x80\xc0\xaf\xc3\xa9", ["\ufffd" * 5 + "\u00e9"]),
        (4, b"x\n\xe2\x80\xa8", ["x", "\u2028"]),
        (5, b"x\n\xc2\x85", ["x", "\u0085"]),
        (6, b"\xe9" + b"long " * 200_000 + b"\xff", ["\ufffd" + "long " * 200_000 + "\ufffd"]),
    ]
    files = spark.createDataFrame([b[:2] for b in bodies], "raw_file_id long, body binary")
    got = {}
    for r in file_lines(files).orderBy("raw_file_id", "line_no").collect():
        got.setdefault(r["raw_file_id"], []).append(r["line"])
    assert got == {b[0]: b[2] for b in bodies}


def test_record_files_keep_marks_inside(spark, scratch):
    # A byte-order mark at the start of the file and another one, as text, in a later line.
    with open(os.path.join(scratch, "records.txt"), "wb") as f:
        f.write("\ufeffone\n\ufefftwo\n".encode() + b"th\xe2\x82ree\n")
    got = [r["line"] for r in read_records(spark, scratch).collect()]
    assert got == ["one", "\ufefftwo", "th\ufffd\ufffdree"]
