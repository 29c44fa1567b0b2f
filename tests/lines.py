"""Builders of small fixed-width survey lines for tests (all values made up for the tests)."""

# (position, text) of the base line: a valid record whose every field is filled.
BASE_FIELDS = [
    (1, "000000000012345"), (16, "12"), (18, "2017"), (24, "201"), (31, " 1"), (33, " 2"), (35, " 1"),
    (37, " 1"), (39, " 9"), (61, " 1"), (65, " 2"), (71, "06789"), (91, "5"), (139, " 1"),
]


def put(line: str, position: int, text: str) -> str:
    """``line`` with ``text`` written from 1-based ``position``."""
    chars = list(line.ljust(position - 1 + len(text)))
    chars[position - 1 : position - 1 + len(text)] = list(text)
    return "".join(chars)


def base_line() -> str:
    line = " " * 140
    for position, text in BASE_FIELDS:
        line = put(line, position, text)
    return line


def with_fields(*changes: tuple[int, str]) -> str:
    line = base_line()
    for position, text in changes:
        line = put(line, position, text)
    return line
