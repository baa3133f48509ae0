"""Parsing typed-in amounts into ``decimal(9,2)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Largest magnitude of decimal(9,2).
AMOUNT_LIMIT = "9999999.99"


def trimmed(c: Column) -> Column:
    """Text with outer white space removed (any Unicode White_Space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_plain_decimal(text: Column) -> Column:
    """True for a plain decimal number after trimming; NULL for NULL text."""
    return trimmed(text).rlike(PLAIN_DECIMAL)


def rounded_amount(text: Column) -> Column:
    """The number rounded half away from zero to two places.

    NULL when the text is not a plain decimal, or when it has more than 20
    integer digits (far beyond decimal(9,2), so it cannot fit either way).
    """
    t = trimmed(text)
    return F.round(F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(38,18)")), 2)


def fits_amount(text: Column) -> Column:
    """True when the text is a plain decimal that fits decimal(9,2) once rounded."""
    r = rounded_amount(text)
    return F.coalesce(r.isNotNull() & (F.abs(r) <= F.lit(AMOUNT_LIMIT).cast("decimal(9,2)")), F.lit(False))


def to_amount(text: Column) -> Column:
    """The text as decimal(9,2) when it fits, else NULL."""
    return F.when(fits_amount(text), rounded_amount(text).cast("decimal(9,2)"))
