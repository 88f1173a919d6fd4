"""Scalar column expressions: trimming, strict number parsing, the word rule and tokens.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A base-10 integer: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A decimal number: optional sign, digits with an optional point and fraction
# (at least one digit in all), optional exponent.  NaN, infinities, hex, commas
# and type suffixes are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A word is usable when it starts with an ASCII letter or a Hebrew letter (alef to tav).
VALID_START_PATTERN = "^[A-Za-zא-ת]"

# A token is a maximal run of letters, marks and digits, or any other single
# character that is not white space (space, tab, LF, VT, FF, CR).
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (Spark's trim keeps \\r)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Strictly parse a base-10 integer after trimming; null when malformed or out of range."""
    t = java_trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_decimal(c: Column | str) -> Column:
    """Strictly parse a decimal number as a double after trimming; null when malformed."""
    t = java_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def starts_validly(c: Column | str) -> Column:
    """True when the word is non-empty and starts with A-Z, a-z or a Hebrew letter."""
    return F.coalesce(_col(c).rlike(VALID_START_PATTERN), F.lit(False))


def decade_of(year: Column | str) -> Column:
    """First year of the decade: year - year % 10, the remainder taking the year's sign."""
    y = _col(year)
    return y - y % 10


def tokens(text: Column | str) -> Column:
    """The text's tokens, left to right (an empty array for a null text)."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def java_double_text(c: Column | str) -> Column:
    """A double written as Java writes it (1.0E-4, 0.5, NaN, Infinity)."""
    return _col(c).cast("string")
