"""Shifted lines and blank household ids, judged on survey lines that the tests damage."""

from pyspark.sql import functions as F

from linecodex import household_survey as hs
from linecodex.operators.decode import LineDecoder, decode_lines, valid_lines
from linecodex.plans import linkage, repair

CODES = ("time_of_interview", *[f"{c}_code" for c in hs.LABEL_ORDER])


def test_shifted_lines_are_put_right(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/survey_lines.parquet").select("line_id", "line").distinct()
    text, cut = F.col("line"), lambda at, skip: F.concat(F.substring("line", 1, at), F.substring("line", at + 1 + skip, 2000))
    damaged = F.when(F.length("line") < 140, text).when(F.col("line_id") % 37 == 0, cut(26, 1)).when(F.col("line_id") % 37 == 1, cut(80, 2))
    damaged = damaged.when(F.col("line_id") % 37 == 2, F.concat(F.substring("line", 1, 45), F.lit("7"), F.substring("line", 46, 2000)))
    seen = lines.withColumn("line", damaged.otherwise(text))
    got = repair.repaired_lines(seen)
    codes = {r[0]: tuple(r)[1:] for r in decode_lines(lines, names=CODES).collect()}
    right = {r[0]: codes[r[0]] == tuple(r)[1:] for r in decode_lines(got, names=CODES).collect()}
    before = {r["line_id"]: r["line"] for r in seen.collect()}
    hit = {r["line_id"] for r in lines.where((F.length("line") >= 140) & (F.col("line_id") % 37 < 3)).collect()}
    assert set(right) == set(before)
    assert sum(right[i] for i in hit) >= 0.8 * len(hit) > 500
    changed = {r["line_id"] for r in got.where("changed").collect()}
    assert all((r["line"] != before[r["line_id"]]) == (r["line_id"] in changed) for r in got.collect())
    assert len(changed - hit) <= 0.005 * (len(right) - len(hit))


def test_repair_of_odd_lines(spark):
    rows = [(1, ""), (2, " " * 140), (3, "é\r"), (3, "é\r"), (4, "x" * 1000)]
    got = repair.repaired_lines(spark.createDataFrame(rows, "line_id long, line string"))
    assert sorted(r["line_id"] for r in got.collect()) == [1, 2, 3, 4]
    assert repair.repaired_lines(spark.createDataFrame([], "line_id long, line string")).count() == 0


def test_blanked_households_are_found_again(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/survey_lines.parquet")
    named = (LineDecoder("line").household_identifier() != hs.BLANK_HOUSEHOLD_ID) & F.col("file_id").isNotNull()
    chosen = valid_lines(lines).where(named & (F.xxhash64("line_id") % 10 == 0))
    ids = decode_lines(chosen, keys=("line_id", "file_id"), names=("time_of_interview", "full_household_identifier")).distinct().collect()
    blank = F.concat(F.lit(" " * 15), F.substring("line", 16, 55), F.lit(" " * 5), F.substring("line", 76, 2000))
    hidden = lines.join(chosen.select("line_id").distinct().withColumn("hide", F.lit(True)), "line_id", "left")
    hidden = hidden.withColumn("line", F.when(F.col("hide"), blank).otherwise(F.col("line")))
    got = {r["line_id"]: r["restored_identifier"] for r in linkage.restored_household_ids(hidden).collect()}
    others = decode_lines(valid_lines(hidden.where("hide IS NULL")), keys=("file_id",), names=("time_of_interview", "full_household_identifier"))
    left = {tuple(r) for r in others.distinct().collect()}
    named = [r for r in ids if got[r["line_id"]]]
    findable = [r for r in ids if tuple(r)[1:] in left]
    assert sum(got[r["line_id"]] == r["full_household_identifier"] for r in named) >= 0.95 * len(named) > 500
    assert sum(got[r["line_id"]] == r["full_household_identifier"] for r in findable) >= 0.9 * len(findable)


def test_every_blank_line_has_one_row(spark, odd):
    lines = spark.read.parquet(f"{odd}/survey_lines.parquet")
    got = linkage.restored_household_ids(lines).collect()
    blank = decode_lines(valid_lines(lines), names=("full_household_identifier",)).where(F.col("full_household_identifier") == hs.BLANK_HOUSEHOLD_ID)
    assert sorted(r["line_id"] for r in got) == sorted(r["line_id"] for r in blank.select("line_id").distinct().collect())
    assert linkage.restored_household_ids(lines.limit(0)).count() == 0


def test_lines_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)
    same = F.udf(lambda line: computed.add(1) or line)
    lines = spark.createDataFrame([(i, f"{i:140}") for i in range(50)], "line_id long, line string")
    assert repair.repaired_lines(lines.select("line_id", same("line").alias("line"))).count() == 50
    assert computed.value == 50
