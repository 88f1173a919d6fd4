"""Column expressions shared by the operators."""

from wordbond.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TOKEN_PATTERN,
    VALID_START_PATTERN,
    decade_of,
    java_double_text,
    java_trim,
    parse_decimal,
    parse_integer,
    starts_validly,
    tokens,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "TOKEN_PATTERN",
    "VALID_START_PATTERN",
    "decade_of",
    "java_double_text",
    "java_trim",
    "parse_decimal",
    "parse_integer",
    "starts_validly",
    "tokens",
]
