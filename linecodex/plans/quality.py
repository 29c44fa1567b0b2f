"""Data-quality reports over the landed lines: replays, repeated texts, lengths, unmapped
codes, per-file counts and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import household_survey as hs
from ..layout import INVALID_FORMAT, UNKNOWN
from ..operators.decode import LineDecoder, decode_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.joins import lookup_join, small_side
from ..sources import tables


def replayed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_ids landed more than once, with their number of copies.

    Counting is partial per task, so a line_id replayed into many rows costs one row per task.
    """
    lines = tables.survey_lines(spark, tables_dir)
    counts = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def repeated_line_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts carried by at least two distinct line_ids, compared exactly.

    Texts are first counted by a 96-bit fingerprint (two independent hashes), so the two
    shuffles of the distinct count move 20-byte rows instead of whole lines. Fingerprints
    held by two or more line_ids are the candidates; a collision can only add candidates,
    never hide a repeated text. Only lines with a candidate fingerprint (broadcast when
    their number allows) are then grouped by their actual text and counted exactly.
    """
    lines = tables.survey_lines(spark, tables_dir).select("line_id", "line")
    fingerprint = [F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")]
    printed = lines.select("line_id", "line", *fingerprint)
    candidates = (
        printed.groupBy("h1", "h2")
        .agg(F.count_distinct("line_id").alias("ids"))
        .where(F.col("ids") >= 2)
        .select("h1", "h2")
    )
    hits = printed.join(small_side(candidates), ["h1", "h2"], "left_semi")
    counts = hits.groupBy("line").agg(F.count_distinct("line_id").alias("line_ids"))
    return counts.where(F.col("line_ids") >= 2)


def line_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct line_ids per line length in characters (short, empty and overlong records show up)."""
    lines = tables.survey_lines(spark, tables_dir)
    return lines.groupBy(F.length("line").cast("int").alias("length")).agg(
        F.count_distinct("line_id").alias("lines")
    )


def unmapped_codes(lines: DataFrame) -> DataFrame:
    """Per coded field, every code whose label is Unknown or Invalid Format, with its line count.

    Each valid line is decoded once, unpivoted into ten (field, code, label) rows and
    filtered to the misses inside the same generated-code stage, so the shuffle carries
    only the exceptions. Distinct line_ids are counted, so replays count once.
    """
    names = [c for label in hs.LABEL_ORDER for c in (f"{label}_code", label)]
    decoded = decode_lines(valid_lines(lines.select("line_id", "line")), names=names)
    entries = [
        F.struct(F.lit(label).alias("field"), F.col(f"{label}_code").alias("code"), F.col(label).alias("label"))
        for label in hs.LABEL_ORDER
    ]
    cells = decoded.select("line_id", F.explode(F.array(*entries)).alias("e")).select("line_id", "e.*")
    misses = cells.where(F.col("label").isin(UNKNOWN, INVALID_FORMAT))
    return misses.groupBy("field", "code", "label").agg(F.count_distinct("line_id").alias("lines"))


def unmapped_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of valid lines that find no label in their codebook, per field, with counts."""
    return unmapped_codes(tables.survey_lines(spark, tables_dir))


def lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed and undecodable distinct lines of every delivered file (0 for files with none).

    Lines are reduced to one row per file before they meet the manifest, so the join is
    between two tables the size of the manifest.
    """
    lines = tables.survey_lines(spark, tables_dir).where(F.col("file_id").isNotNull())
    flagged = one_row_per_key(
        lines.select("file_id", "line_id", (~LineDecoder("line").is_valid()).alias("invalid"))
    )
    per_file = flagged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("invalid"), 1)).alias("invalid_lines")
    )
    files = tables.survey_files(spark, tables_dir).select("file_id", "file_name")
    joined = files.join(per_file, "file_id", "left")
    return joined.select(
        "file_id",
        "file_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("invalid_lines", F.lit(0)).cast("bigint").alias("invalid_lines"),
    )


LATE_AFTER_SECONDS = 24 * 3600


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, lines that landed more than a day after the file's delivery."""
    lines = tables.survey_lines(spark, tables_dir).where(
        F.col("file_id").isNotNull() & F.col("arrived_at").isNotNull()
    )
    narrow = lines.select("file_id", "line_id", "arrived_at")
    dated = lookup_join(narrow, tables.survey_files(spark, tables_dir), "file_id", ("delivered_at",), how="inner")
    late = dated.where(
        F.unix_micros("arrived_at") > F.unix_micros("delivered_at") + F.lit(LATE_AFTER_SECONDS * 1_000_000)
    )
    return late.groupBy("file_id").agg(
        F.count_distinct("line_id").alias("late_lines"), F.max("arrived_at").alias("last_arrival")
    )


def period_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose interview period differs from the survey month of their delivery.

    Whether a line mismatches depends only on its (file_id, period) pair, and there are few
    distinct pairs. So the pairs are found first (a small aggregate), only they meet the
    manifest, and the lines are then filtered against the mismatching pairs, broadcast when
    their count allows. Only mismatching lines are deduplicated.
    """
    lines = tables.survey_lines(spark, tables_dir).where(F.col("file_id").isNotNull())
    periods = decode_lines(
        valid_lines(lines.select("line_id", "file_id", "line")),
        keys=("line_id", "file_id"),
        names=("time_of_interview",),
    )
    pairs = periods.select("file_id", "time_of_interview").distinct()
    dated = lookup_join(
        pairs, tables.survey_files(spark, tables_dir), "file_id", ("survey_year", "survey_month"), how="inner"
    )
    survey_period = F.concat(
        F.col("survey_year").cast("string"), F.lit("/"), F.lpad(F.col("survey_month").cast("string"), 2, "0")
    )
    mismatched = (
        dated.withColumn("survey_period", survey_period)
        .where(F.col("time_of_interview") != F.col("survey_period"))
        .select("file_id", "time_of_interview", "survey_period")
    )
    hits = periods.join(small_side(mismatched), ["file_id", "time_of_interview"])
    return one_row_per_key(hits.select("line_id", "file_id", "time_of_interview", "survey_period"))
