"""Native column expressions that turn codes into labels through a codebook.

Codebooks become literal maps that Catalyst folds into one constant, so a lookup is a
single map probe per row inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import INVALID_FORMAT, UNKNOWN, Field, Rule
from .text import WHITESPACE

#: An integer code is readable when it is an optional sign followed by ASCII digits.
READABLE_INTEGER = r"^[+-]?[0-9]+\z"

# Whitespace that stripping removes but filling leaves alone (every kind but the space).
_EDGE = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE if c != " ") + "]"

#: The same test on the raw slice, before filling and stripping: spaces become digits and
#: other whitespace may only stand at either end. One regex replaces fill, strip and test.
READABLE_RAW_INTEGER = f"^{_EDGE}*[+-]?[0-9 ]+{_EDGE}*\\z"


def codebook_map(codebook: Mapping) -> Column:
    """A literal ``MAP`` column holding the codebook."""
    pairs = []
    for code, label in codebook.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def lookup(key: Column, codebook: Mapping) -> Column:
    """The label of ``key``; ``Unknown`` when the codebook does not list it (or key is NULL)."""
    return F.coalesce(F.try_element_at(codebook_map(codebook), key), F.lit(UNKNOWN))


def is_readable_integer(code: Column) -> Column:
    """True when ``code`` is an optional ``+``/``-`` and one or more ASCII digits."""
    return F.regexp_like(code, F.lit(READABLE_INTEGER))


def is_readable_raw_integer(raw_slice: Column) -> Column:
    """True when the raw slice, once filled and stripped, is a readable integer code."""
    return F.regexp_like(raw_slice, F.lit(READABLE_RAW_INTEGER))


def label_for(code: Column, spec: Field, *, strict: bool = False, readable: Column | None = None) -> Column:
    """The label expression of one coded field, following the field's decode rule.

    For integer fields an unreadable code gives NULL, or with ``strict`` an error that names
    the field and the code; callers that only decode valid lines never see either.
    ``readable`` may pass a cheaper equivalent of the readability test.
    """
    if spec.rule is Rule.FULL_WIDTH:
        return F.when(F.length(code) == spec.width, lookup(code, spec.codebook)).otherwise(
            F.lit(INVALID_FORMAT)
        )
    if spec.rule is Rule.TEXT:
        return lookup(code, spec.codebook)
    if spec.rule is Rule.INTEGER:
        ok = is_readable_integer(code) if readable is None else readable
        value = lookup(code.try_cast("int"), spec.codebook)
        if strict:
            failure = F.raise_error(
                F.concat(
                    F.lit(f"unreadable integer field {spec.label}: code '"), code, F.lit("'")
                )
            )
            return F.when(ok, value).otherwise(failure)
        return F.when(ok, value)
    raise ValueError(f"field {spec.name} has no label")
