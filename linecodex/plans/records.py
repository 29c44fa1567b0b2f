"""Jobs that produce decoded survey records, one row per line.

Each public function takes a session and the folder holding the landed tables and returns
a DataFrame. Jobs that must write (the decoded table and its quarantine, the CSV extract,
the monthly load) do so and return what they wrote, read back.

Replays are removed on the narrow raw pair (line_id, line) before decoding, so the one
shuffle of these jobs moves raw text, not the 23 wider decoded columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import household_survey as hs
from ..operators.decode import LineDecoder, decode_lines, invalid_lines, valid_lines
from ..operators.dedup import one_row_per_key
from ..operators.joins import lookup_join
from ..operators.sampling import first_distinct
from ..session import materialize, new_output_dir
from ..sources import sinks, tables
from .tabulations import (
    PHONE_LABELS,
    phone_access_declined_condition,
    phone_elsewhere_accepted_condition,
)

DECODED_WITH_ID = ("line_id", *hs.DECODED_COLUMNS)
QUARANTINE_COLUMNS = ("line_id", "file_id", "line_no", "line", "reason")


def _distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, line) once per line_id."""
    return one_row_per_key(tables.survey_lines(spark, tables_dir).select("line_id", "line"))


# --- the decoded table and its quarantine -------------------------------------------------


def decoded_records(lines: DataFrame) -> DataFrame:
    """line_id and the 23 decoded columns of every distinct valid line of ``lines``."""
    return decode_lines(one_row_per_key(valid_lines(lines.select("line_id", "line"))))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Distinct invalid lines as landed, with the label name of their first unreadable field."""
    raw = lines.select("line_id", "file_id", "line_no", "line")
    return one_row_per_key(invalid_lines(raw)).select(*QUARANTINE_COLUMNS)


@dataclass(frozen=True)
class DecodeOutput:
    decoded: str
    quarantine: str


def run_decode(lines: DataFrame, out_dir: str) -> DecodeOutput:
    """Write the decoded table and the quarantine under ``out_dir``, replacing earlier runs.

    Validity depends only on the line text, which replayed copies share, so each output is
    computed by its own pass: the decoded pass shuffles only valid lines and the
    quarantine pass only the few invalid ones, and every distinct line_id lands in
    exactly one of the two. Nothing is cached between the passes.
    """
    out = DecodeOutput(os.path.join(out_dir, "decoded"), os.path.join(out_dir, "quarantine"))
    sinks.write_parquet(decoded_records(lines), out.decoded)
    sinks.write_parquet(quarantined_lines(lines), out.quarantine)
    return out


def decode_survey_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every landed line: write decoded records and quarantine; return the decoded table."""
    out = run_decode(
        tables.survey_lines(spark, tables_dir), out_dir or new_output_dir(spark, "decoded")
    )
    return spark.read.parquet(out.decoded).select(*DECODED_WITH_ID)


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be decoded, as landed, with the first unreadable field."""
    return quarantined_lines(tables.survey_lines(spark, tables_dir))


def decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every distinct line; the job fails on the first unreadable integer field.

    The error names the field and its code. Use it where an undecodable line means a
    broken delivery that must stop the run.
    """
    lines = _distinct_lines(spark, tables_dir)
    return decode_lines(lines.where(LineDecoder("line").require_valid()), strict=True)


# --- extracts and projections ---------------------------------------------------------------


def export_sample(lines: DataFrame, path: str, n: int = 100) -> None:
    """Write ``n`` decoded records (any ``n``; a limit, not a sample) as CSV with a header."""
    picked = first_distinct(valid_lines(lines.select("line_id", "line")), n)
    sinks.write_csv_extract(decode_lines(picked, keys=()), path)


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back with every column as text; empty values come back as ``''``."""
    schema = StructType([StructField(c, StringType()) for c in hs.DECODED_COLUMNS])
    df = spark.read.option("header", True).option("multiLine", True).schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in hs.DECODED_COLUMNS])


def export_sample_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export 100 decoded records to CSV and return them as read back from the files."""
    path = out_dir or new_output_dir(spark, "mapped_data")
    export_sample(tables.survey_lines(spark, tables_dir), path)
    return read_csv_extract(spark, path)


def labels_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records with identifier, period and the ten labels, without codes or raw text."""
    lines = valid_lines(tables.survey_lines(spark, tables_dir).select("line_id", "line"))
    # The raw line is narrower than the twelve labels: remove replays first, decode after.
    return decode_lines(one_row_per_key(lines), names=hs.LABEL_COLUMNS)


def decoded_view_sql(spark: SparkSession, tables_dir: str, view: str = "processed_data") -> DataFrame:
    """Register the decoded records as the session view ``view`` and query it with SQL."""
    decoded_records(tables.survey_lines(spark, tables_dir)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def _filtered_records(spark: SparkSession, tables_dir: str, condition) -> DataFrame:
    """Decoded records of the distinct valid lines meeting a condition on phone labels.

    The condition is tested on the landed rows, so only matching lines are shuffled.
    """
    d = LineDecoder("line")
    raw = valid_lines(tables.survey_lines(spark, tables_dir).select("line_id", "line"))
    tagged = raw.select(
        "line_id",
        "line",
        *[d.column(c) for c in PHONE_LABELS],
    )
    matching = tagged.where(condition).select("line_id", "line")
    return decode_lines(one_row_per_key(matching))


def filter_phone_elsewhere_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded responders with no home telephone, reachable elsewhere, who accepted a phone interview."""
    return _filtered_records(spark, tables_dir, phone_elsewhere_accepted_condition())


def filter_phone_access_declined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded responders with telephone access who declined a telephone interview."""
    return _filtered_records(spark, tables_dir, phone_access_declined_condition())


def _distinct_projection(spark: SparkSession, tables_dir: str, names) -> DataFrame:
    """line_id and decoded columns ``names`` of every distinct line, valid or not."""
    lines = tables.survey_lines(spark, tables_dir).select("line_id", "line")
    return one_row_per_key(decode_lines(lines, names=names))


def zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line with its spaces turned into zeros."""
    return _distinct_projection(spark, tables_dir, ("cleaned_data",))


SLICED_FIELDS = tuple(f.name for f in hs.LAYOUT.fields)


def slice_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen fixed-width fields of every distinct line, filled and stripped."""
    return _distinct_projection(spark, tables_dir, SLICED_FIELDS)


def household_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-character household identifier of every distinct line."""
    return _distinct_projection(spark, tables_dir, ("full_household_identifier",))


def interview_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interview period ``year/month`` of every distinct line."""
    return _distinct_projection(spark, tables_dir, ("time_of_interview",))


def raw_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten coded fields of every distinct line as written (not normalised)."""
    order = sorted(hs.LAYOUT.coded(), key=lambda f: f.position)
    return _distinct_projection(spark, tables_dir, tuple(f.name for f in order))


def decode_field(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """line_id, code and label of one coded field over every distinct line that can hold it.

    Integer-coded fields leave out the lines where that field is unreadable; the other
    fields cover every line.
    """
    spec = hs.LAYOUT[label]
    lines = tables.survey_lines(spark, tables_dir).select("line_id", "line")
    if spec.integer_rule:
        lines = lines.where(LineDecoder("line").readable(label))
    return one_row_per_key(decode_lines(lines, names=(spec.name, label)))


def decode_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "final_survey_outcome")


def decode_housing_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "type_of_housing_unit")


def decode_household_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "household_type")


def decode_phone_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "has_telephone")


def decode_phone_elsewhere(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "has_telephone_reachable")


def decode_phone_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "is_telephone_acceptable")


def decode_interview_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "type_of_interview")


def decode_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "family_income_range")


def decode_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "geo_div")


def decode_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_field(spark, tables_dir, "race")


# --- month-partitioned load -----------------------------------------------------------------

MONTHLY_COLUMNS = ("line_id", "file_id", "survey_year", "survey_month", *hs.DECODED_COLUMNS)


def monthly_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Decoded valid lines with the survey year and month of the file they came in."""
    raw = one_row_per_key(valid_lines(lines.select("line_id", "file_id", "line")))
    dated = lookup_join(raw, files, "file_id", ("survey_year", "survey_month"))
    return decode_lines(dated, keys=("line_id", "file_id", "survey_year", "survey_month"))


MONTH = ("survey_year", "survey_month")
#: How Spark names the folder of a partition whose column is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _replace_months(new: DataFrame, loaded: set[tuple[int, int]], arrived: DataFrame, path: str) -> None:
    """Make ``new`` all that the table at ``path`` holds of the ``loaded`` months.

    Lines without a month have no delivery that a load could replace as a whole; those stored
    before stay unless their line_id has ``arrived`` again.
    """
    spark = new.sparkSession
    stored = tables.read_written(spark, path, new.schema)
    undated = stored.where(F.col("survey_year").isNull()).join(arrived, "line_id", "left_anti")
    undated = materialize(undated)  # its partition is about to be replaced
    held = {tuple(r) for r in stored.select(*MONTH).distinct().collect()} & (loaded | {(None, None)})
    rows = new.unionByName(undated)
    sinks.write_partitions(rows, path, MONTH)
    # Partitions that get no row are not touched by that, so they are emptied one by one.
    for values in held - {tuple(r) for r in rows.select(*MONTH).distinct().collect()} if held else ():
        folders = [f"{c}={NO_VALUE if v is None else v}" for c, v in zip(MONTH, values)]
        nothing = spark.createDataFrame([], new.drop(*MONTH).schema)
        sinks.write_parquet(nothing, os.path.join(path, *folders))


def load_months(lines: DataFrame, files: DataFrame, out_dir: str) -> DecodeOutput:
    """Load decoded lines into a table partitioned by survey year and month.

    The months of the files that ``lines`` came in are replaced as a whole, in the decoded
    table and in the quarantine, which is partitioned the same way; other months stay as they
    were. Lines without a known file are merged by line_id.
    """
    out = DecodeOutput(os.path.join(out_dir, "decoded"), os.path.join(out_dir, "quarantine"))
    months = lookup_join(lines.select("file_id").distinct(), files, "file_id", MONTH, how="inner")
    loaded = {tuple(r) for r in months.select(*MONTH).distinct().collect()}
    arrived = lines.select("line_id").distinct()
    _replace_months(monthly_records(lines, files), loaded, arrived, out.decoded)
    bad = lookup_join(quarantined_lines(lines), files, "file_id", MONTH)
    _replace_months(bad, loaded, arrived, out.quarantine)
    return out


def load_monthly_decoded(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed month into a month-partitioned decoded table and return it."""
    out = load_months(
        tables.survey_lines(spark, tables_dir),
        tables.survey_files(spark, tables_dir),
        out_dir or new_output_dir(spark, "monthly"),
    )
    stored = spark.read.parquet(out.decoded)
    return stored.select(
        *[
            F.col(c).cast("int").alias(c) if c in ("survey_year", "survey_month") else F.col(c)
            for c in MONTHLY_COLUMNS
        ]
    )
