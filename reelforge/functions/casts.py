"""Strict casts for string columns that accept only the standard format of each type.

Spark's built-in casts also accept 'NaN', '1d' or a bare year. These return null instead, and
tolerate only leading and trailing spaces.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def to_integer(cell: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return _extract_full_match(cell, _INTEGER).try_cast("bigint")


def to_number(cell: Column) -> Column:
    """Parse a finite double, with optional sign, fraction and exponent."""
    number = _extract_full_match(cell, _DECIMAL).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def to_date(cell: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _extract_full_match(cell, _ISO_DATE).try_cast("date")


def to_flag(cell: Column) -> Column:
    """Return true for exactly 'True' and false for anything else, including null."""
    return cell.eqNullSafe("True")


def _extract_full_match(cell: Column, pattern: str) -> Column:
    return F.regexp_extract(cell, rf"\A *+({pattern}) *+\z", 1)
