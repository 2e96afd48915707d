"""String column expressions used by every parser.

All of them are built-in Spark expressions, so parsing stays inside
whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and the space (U+0000 to U+0020): what the file formats
# treat as padding around a field.  Spark's plain ``trim`` only strips spaces.
PADDING = "".join(chr(code) for code in range(0x21))

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def strip_padding(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(col, F.lit(PADDING))


def parse_integer(text: Column, int32: bool = False) -> Column:
    """A decimal integer with optional sign, else null.

    Values outside 64 bits (or 32 bits when ``int32``) are null as well.
    """
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if int32:
        value = F.when(value.between(INT32_MIN, INT32_MAX), value)
    return value


def parse_decimal(text: Column) -> Column:
    """A decimal number (optional sign, digits, optional point and digits), else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def split_fields(text: Column, separator_regex: str) -> Column:
    """Split keeping every empty field, including trailing ones."""
    return F.split(text, separator_regex, -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of a split array, padding removed; null when absent."""
    return strip_padding(F.get(fields, position - 1))
