"""Native column expressions for fixed-width text: filling, slicing and stripping.

Everything here builds Catalyst expressions, so it runs inside whole-stage code generation
on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character that counts as whitespace when a code is stripped: the Unicode
#: whitespace characters, which include tab, CR and the separators U+001C to U+001F.
#: Derived by rule from Python's ``str.isspace`` (all such characters lie in the BMP).
WHITESPACE = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())


def zero_fill(line: Column) -> Column:
    """Replace every space (U+0020) with the digit ``0``; length and offsets are kept.

    Tabs, CR and non-ASCII characters are left as they are.
    """
    return F.replace(line, F.lit(" "), F.lit("0"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tab, CR, U+001C-U+001F, ...)."""
    return F.trim(text, F.lit(WHITESPACE))


def slice_chars(line: Column, position: int, width: int) -> Column:
    """Characters ``position`` to ``position + width - 1`` (1-based) of ``line``.

    A slice past the end of a short line is shorter or ``''``; it is never NULL or an error.
    """
    return F.substring(line, position, width)


def field_code(line: Column, position: int, width: int) -> Column:
    """A field's code: the slice, zero-filled, then stripped.

    The slice is cut before filling, which is equivalent because filling keeps every
    character's position, and keeps the whole-line ``replace`` out of filters that
    Catalyst pushes down to the individual fields.
    """
    return strip_whitespace(zero_fill(slice_chars(line, position, width)))
