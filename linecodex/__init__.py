"""Decode fixed-width household-survey files on Spark and tabulate them.

The record layout and codebooks are data (:mod:`linecodex.household_survey`); decoding is a
set of native column expressions (:mod:`linecodex.operators.decode`); the jobs in
:mod:`linecodex.plans` and :mod:`linecodex.streaming` read the landed tables and return
DataFrames.
"""

from .household_survey import DECODED_COLUMNS, LAYOUT
from .operators.decode import LineDecoder, decode_lines, invalid_lines, valid_lines

__all__ = ["DECODED_COLUMNS", "LAYOUT", "LineDecoder", "decode_lines", "invalid_lines", "valid_lines"]
