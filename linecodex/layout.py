"""Declarative description of a fixed-width record.

A layout is a list of fields. Each field names a 1-based character position, a width and,
for coded fields, a decode rule and a codebook. The decoding operators turn a layout into
native Spark column expressions, so a new fixed-width file needs a new layout, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import Enum


class Rule(str, Enum):
    """How a field's code is turned into a label."""

    #: Kept as text; no label column.
    PLAIN = "plain"
    #: Looked up as text, but only when the code fills the whole field width;
    #: a shorter or longer code is labelled ``Invalid Format``.
    FULL_WIDTH = "full_width"
    #: Parsed as a signed integer (``01``, ``+1`` and ``1`` agree) and looked up by value.
    #: A code that is not an optional sign and ASCII digits makes the line undecodable.
    INTEGER = "integer"
    #: Looked up as the text written, so only ``01`` matches ``01``.
    TEXT = "text"


UNKNOWN = "Unknown"
INVALID_FORMAT = "Invalid Format"


@dataclass(frozen=True)
class Field:
    """One fixed-width field.

    ``name`` is the column holding the code; ``label`` the column holding the decoded
    label (coded fields only).
    """

    name: str
    position: int
    width: int
    rule: Rule = Rule.PLAIN
    label: str | None = None
    codebook: dict = field(default_factory=dict, hash=False, compare=False)

    def __post_init__(self) -> None:
        if self.position < 1 or self.width < 1:
            raise ValueError(f"field {self.name}: position and width must be positive")
        if self.rule is not Rule.PLAIN and not self.label:
            raise ValueError(f"field {self.name}: a coded field needs a label column")
        if self.rule is Rule.INTEGER and not all(isinstance(k, int) for k in self.codebook):
            raise ValueError(f"field {self.name}: integer codebooks need int keys")
        if self.rule in (Rule.TEXT, Rule.FULL_WIDTH) and not all(
            isinstance(k, str) for k in self.codebook
        ):
            raise ValueError(f"field {self.name}: text codebooks need str keys")

    @property
    def integer_rule(self) -> bool:
        return self.rule is Rule.INTEGER

    @property
    def end(self) -> int:
        """Last 1-based character position the field covers."""
        return self.position + self.width - 1


@dataclass(frozen=True)
class Layout:
    """An ordered set of fields of one fixed-width record type."""

    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError("field names must be unique")

    def __getitem__(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name or f.label == name:
                return f
        raise KeyError(name)

    @property
    def record_width(self) -> int:
        """Characters a line needs to hold every field."""
        return max(f.end for f in self.fields)

    def coded(self) -> list[Field]:
        """Fields that carry a label, in layout order."""
        return [f for f in self.fields if f.rule is not Rule.PLAIN]

    def integer_fields(self) -> list[Field]:
        """Integer-coded fields in position order; these decide whether a line is valid."""
        return sorted(
            (f for f in self.fields if f.rule is Rule.INTEGER), key=lambda f: f.position
        )
