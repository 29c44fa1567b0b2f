"""Counts by delivered survey month, using the delivery manifest (``survey_files``), and the
repair of lines that lost their delivery.

Lines are first reduced to counts per file_id; only these per-file counts meet the manifest,
so the join is between two tables the size of the manifest, whatever the number of lines.
A line whose file_id is NULL or unknown falls in the group whose year and month are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.decode import decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.joins import lookup_join, small_side
from ..operators.tabulate import RESPONDER_COUNT
from ..household_survey import LABEL_ORDER
from ..sources import tables

MONTH = ("survey_year", "survey_month")


def _per_month(spark: SparkSession, tables_dir: str, labels: Sequence[str]) -> DataFrame:
    lines = valid_lines(tables.survey_lines(spark, tables_dir).select("line_id", "file_id", "line"))
    rows = decode_lines(lines, keys=("line_id", "file_id"), names=labels)
    # Each line_id belongs to one file, so per-file distinct counts add up exactly.
    per_file = rows.groupBy("file_id", *labels).agg(F.count_distinct("line_id").alias("n"))
    files = tables.survey_files(spark, tables_dir).select("file_id", *MONTH)
    dated = per_file.join(files, "file_id", "left")
    return dated.groupBy(*MONTH, *labels).agg(F.sum("n").cast("bigint").alias(RESPONDER_COUNT))


def count_by_survey_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per delivered (survey_year, survey_month); several files of a month add up."""
    return _per_month(spark, tables_dir, ())


def income_by_survey_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responders per family income band for each delivered survey month."""
    return _per_month(spark, tables_dir, ("family_income_range",))


def code_drift(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered month and coded field, how far its codes differ from the month before.

    Lines are counted per file, field and code; the rest works on these counts. Each month's
    shares of codes are set against its own and, with the sign turned, against the next month
    that has lines, so one grouping compares both.
    """
    raw = one_row_per_key(lines.where("file_id IS NOT NULL").select("line_id", "file_id", "line"))
    codes = decode_lines(raw, keys=("file_id",), names=[f"{c}_code" for c in LABEL_ORDER])
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"{c}_code").alias("code")) for c in LABEL_ORDER])
    per_file = codes.select("file_id", F.inline(pairs)).groupBy("file_id", "field", "code").agg(F.count("*").alias("n"))
    dated = lookup_join(per_file, files, "file_id", MONTH, how="inner")
    counts = dated.groupBy(F.struct(*MONTH).alias("month"), "field", "code").agg(F.sum("n").alias("n"))
    counts = small_side(counts)
    # One row per calendar month, so these windows stay small.
    months = counts.where(F.col("field") == LABEL_ORDER[0]).groupBy("month").agg(F.sum("n").alias("lines"))
    in_time = Window.orderBy("month")
    months = months.withColumn("previous", F.lag("month").over(in_time)).withColumn("next", F.lead("month").over(in_time))
    shares = counts.join(F.broadcast(months), "month").withColumn("share", F.col("n") / F.col("lines"))
    none = F.lit(0.0)
    own = shares.select("month", "field", "code", F.col("share").alias("now"), none.alias("before"))
    carried = shares.where("next IS NOT NULL").select(F.col("next").alias("month"), "field", "code", none.alias("now"), F.col("share").alias("before"))
    compared = own.unionByName(carried).groupBy("month", "field", "code").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    drift = compared.groupBy("month", "field").agg(
        (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("distance"),
        F.count_if((F.col("now") > 0) & (F.col("before") == 0)).alias("new_codes"),
    )
    found = drift.join(F.broadcast(months.where("previous IS NOT NULL")), "month")
    previous = [F.col(f"previous.{c}").alias(c.replace("survey", "previous")) for c in MONTH]
    return found.select("month.*", "field", *previous, "lines", "distance", "new_codes")


def code_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each coded field's codes from the previous survey month, and its new codes:
    shifted layouts, changed codebooks and broken deliveries stand out."""
    return code_drift(tables.survey_lines(spark, tables_dir), tables.survey_files(spark, tables_dir))


def restored_file_ids(lines: DataFrame, files: DataFrame) -> DataFrame:
    """For each line without a delivery, the one file of its month whose numbering lacks it.

    A file is a candidate if it covers the line's interview period, has later lines but none of
    that number, and was delivered at most a day before the line landed. A line gets its only
    candidate unless another line claims the same gap. Lines are compared with the files of one
    month, never with each other.
    """
    lost = decode_lines(
        lines.where("file_id IS NULL"), keys=("line_id", "line_no", "arrived_at"), names=("time_of_interview",)
    )
    lost = one_row_per_key(lost)
    lengths = lines.where("file_id IS NOT NULL").groupBy("file_id").agg(F.max("line_no").alias("last_no"))
    period = F.format_string("%d/%02d", *MONTH).alias("time_of_interview")
    known = files.select("file_id", "delivered_at", period).join(lengths, "file_id")
    landed = F.col("arrived_at").isNull() | F.expr("arrived_at BETWEEN delivered_at AND delivered_at + INTERVAL 24 HOURS")
    fits = lost.join(small_side(known), "time_of_interview").where((F.col("line_no") < F.col("last_no")) & landed)
    gaps = ["file_id", "line_no"]
    fits = small_side(fits.select("line_id", *gaps))
    taken = lines.select(*gaps).join(fits.select(*gaps), gaps, "left_semi").distinct()
    fits = fits.join(taken, gaps, "left_anti")
    claims = fits.groupBy(*gaps).agg(F.count("*").alias("claims"))
    per_line = fits.join(claims, gaps).groupBy("line_id").agg(
        F.count("*").alias("candidates"), F.min("file_id").alias("file_id"), F.max("claims").alias("claims")
    )
    sure = (F.col("candidates") == 1) & (F.col("claims") == 1)
    return lost.join(per_line, "line_id", "left").select(
        "line_id", "line_no", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(sure, F.col("file_id")).alias("file_id")
    )


def restore_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give lines that lost their delivery id back to the file with the matching gap."""
    return restored_file_ids(tables.survey_lines(spark, tables_dir), tables.survey_files(spark, tables_dir))
