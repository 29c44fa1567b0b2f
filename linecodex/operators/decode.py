"""Decode fixed-width lines into codes and labels, and classify lines as valid or not.

Every function returns column expressions or applies one ``select``; nothing is evaluated
here. Jobs select only the columns they need and Catalyst prunes the rest, so a count by
income never computes the race label.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import household_survey as hs
from ..functions.codes import is_readable_raw_integer, label_for, lookup
from ..functions.text import field_code, slice_chars, strip_whitespace, zero_fill
from ..layout import Layout, Rule


class LineDecoder:
    """Column expressions that decode one string column holding a fixed-width line."""

    def __init__(self, line: str | Column = "line", layout: Layout = hs.LAYOUT) -> None:
        self.line = F.col(line) if isinstance(line, str) else line
        self.layout = layout

    def code(self, name: str) -> Column:
        """The filled and stripped code of one field, by code or label column name."""
        spec = self.layout[name]
        return field_code(self.line, spec.position, spec.width)

    def label(self, name: str, *, strict: bool = False) -> Column:
        """The label of one coded field, by label column name.

        Two shortcuts avoid the Unicode strip, the costliest step, without changing any
        label: Spark's string-to-integer cast already trims ASCII whitespace and control
        characters, so a readable integer field is cast straight from its filled slice and
        stripped only when that cast fails (non-ASCII whitespace at an edge); and when every
        key of a text codebook fills the whole field and has no whitespace at its ends, the
        filled slice matches a key exactly when its stripped code does.
        """
        spec = self.layout[name]
        if spec.integer_rule and not strict:
            filled = zero_fill(slice_chars(self.line, spec.position, spec.width))
            value = F.coalesce(filled.try_cast("int"), strip_whitespace(filled).try_cast("int"))
            return F.when(self.readable(name), lookup(value, spec.codebook))
        if spec.rule is Rule.TEXT and all(len(k) == spec.width and k == k.strip() for k in spec.codebook):
            return lookup(zero_fill(slice_chars(self.line, spec.position, spec.width)), spec.codebook)
        readable = self.readable(name) if spec.integer_rule else None
        return label_for(self.code(spec.name), spec, strict=strict, readable=readable)

    def readable(self, name: str) -> Column:
        """True when an integer-coded field can be read as a number.

        Tested with one regex on the raw slice, which is equivalent to filling, stripping
        and testing the code, and is the cheapest part of validating a line.
        """
        spec = self.layout[name]
        return is_readable_raw_integer(slice_chars(self.line, spec.position, spec.width))

    def is_valid(self) -> Column:
        """True when every integer-coded field is readable."""
        checks = [self.readable(f.name) for f in self.layout.integer_fields()]
        out = checks[0]
        for check in checks[1:]:
            out = out & check
        return out

    def invalid_reason(self) -> Column:
        """Label column name of the first unreadable integer field in position order; NULL if valid."""
        fields = self.layout.integer_fields()
        expr = F.when(~self.readable(fields[0].name), F.lit(fields[0].label))
        for spec in fields[1:]:
            expr = expr.when(~self.readable(spec.name), F.lit(spec.label))
        return expr

    def require_valid(self) -> Column:
        """True for a valid line; for any other line, an error naming the first unreadable
        field and its code. Used as a filter, it stops the job at the first bad line and no
        column pruning can skip it."""
        fields = self.layout.integer_fields()
        code = F.when(~self.readable(fields[0].name), self.code(fields[0].name))
        for spec in fields[1:]:
            code = code.when(~self.readable(spec.name), self.code(spec.name))
        message = F.concat(
            F.lit("unreadable integer field "), self.invalid_reason(), F.lit(": code '"), code, F.lit("'")
        )
        return F.when(self.is_valid(), F.lit(True)).otherwise(F.raise_error(message))

    def cleaned_data(self) -> Column:
        """The whole line with every space turned into ``0``."""
        return zero_fill(self.line)

    def household_identifier(self) -> Column:
        """Household id part 1 followed by part 2, no separator (20 characters on full lines)."""
        return F.concat(self.code("household_id_1"), self.code("household_id_2"))

    def interview_period(self) -> Column:
        """``<year>/<month>`` as written, not validated."""
        return F.concat(self.code("interview_year"), F.lit("/"), self.code("interview_month"))

    def column(self, name: str, *, strict: bool = False) -> Column:
        """Any column of a decoded record by name, aliased to that name."""
        if name == "cleaned_data":
            expr = self.cleaned_data()
        elif name == "full_household_identifier":
            expr = self.household_identifier()
        elif name == "time_of_interview":
            expr = self.interview_period()
        elif name.endswith("_code") or self.layout[name].label != name:
            expr = self.code(name)
        else:
            expr = self.label(name, strict=strict)
        return expr.alias(name)

    def columns(self, names: Iterable[str] = hs.DECODED_COLUMNS, *, strict: bool = False) -> list[Column]:
        return [self.column(n, strict=strict) for n in names]


def decode_lines(
    lines: DataFrame,
    keys: Iterable[str] = ("line_id",),
    names: Iterable[str] = hs.DECODED_COLUMNS,
    *,
    line: str = "line",
    strict: bool = False,
) -> DataFrame:
    """Project ``keys`` and the decoded columns ``names`` of every row of ``lines``.

    Does not filter: callers decide whether invalid lines are dropped, kept or quarantined.
    """
    decoder = LineDecoder(line)
    return lines.select(*[F.col(k) for k in keys], *decoder.columns(names, strict=strict))


def valid_lines(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """Rows whose line has every integer field readable."""
    return lines.where(LineDecoder(line).is_valid())


def invalid_lines(lines: DataFrame, *, line: str = "line") -> DataFrame:
    """Rows whose line has an unreadable integer field, with ``reason`` naming the first one."""
    decoder = LineDecoder(line)
    return lines.where(~decoder.is_valid()).withColumn("reason", decoder.invalid_reason())
