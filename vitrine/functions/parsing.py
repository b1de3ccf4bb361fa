"""Strict text-to-value parsing for feed fields.

Feed values arrive as text.  Each parser returns a pair of Columns: the parsed
value and a boolean that is true when the text was present but unreadable, so
that decoders can route such rows to a rejects output instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab to carriage return, NEL and the separator classes.
WHITE_SPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_int(c: Column) -> tuple[Column, Column]:
    """Whole number in int range, base 10, sign allowed, white space trimmed.

    NULL gives NULL and is not an error; ``''`` or any other text is an error.
    """
    text = strip_space(c)
    value = F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))
    bad = c.isNotNull() & value.isNull()
    return value, bad


def parse_decimal(c: Column, dtype: str = "decimal(38,20)") -> tuple[Column, Column]:
    """Finite decimal number (sign, fraction and exponent allowed), rounded half up."""
    text = strip_space(c)
    value = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast(dtype))
    bad = c.isNotNull() & value.isNull()
    return value, bad


def parse_double(c: Column) -> tuple[Column, Column]:
    """Decimal number text as a double; NaN and infinities are not accepted."""
    text = strip_space(c)
    value = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    bad = c.isNotNull() & value.isNull()
    return value, bad


def parse_date(c: Column) -> tuple[Column, Column]:
    """A valid calendar date written exactly as yyyy-MM-dd."""
    value = F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    bad = c.isNotNull() & value.isNull()
    return value, bad


def typed_cast(c: Column, dtype: str, strict: bool = True) -> Column:
    """Cast text to ``dtype``; ANSI ``cast`` when strict, ``try_cast`` otherwise."""
    return c.cast(dtype) if strict else c.try_cast(dtype)
