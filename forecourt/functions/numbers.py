"""NUMBER(p) conversion of text, done exactly on the digits.

A value passes when the text, trimmed of spaces, is a decimal number (optional sign,
digits with an optional fraction) whose value, rounded half away from zero to an
integer, has at most ``p`` digits. Rounding an integer half away from zero depends
only on the first fractional digit, so the conversion works on the text and never
goes through floating point or a bounded decimal type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number: optional sign, then digits with an optional fraction, or a
#: fraction alone. ``\z`` anchors at the absolute end of the text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

#: Leading spaces, or trailing spaces up to the absolute end of the text.
TRIM_PATTERN = r"^ +| +\z"

#: The integer digits of a decimal number, without sign or leading zeros.
LEADING_DIGITS_PATTERN = r"^[+-]?0*([0-9]*)"


@dataclass(frozen=True)
class NumberCheck:
    """``value`` is the converted int (NULL for NULL input); ``failed`` flags bad text."""

    value: Column
    failed: Column


def strip_spaces(c: Column) -> Column:
    """The text without leading and trailing spaces (other whitespace is kept)."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def number_parts(text: Column, precision: int) -> list[tuple[str, Column]]:
    """First stage of the conversion: the parts of already trimmed text.

    Kept as separate columns so each regular expression runs once per value.
    """
    t = text
    return [
        ("decimal", t.rlike(DECIMAL_PATTERN)),
        ("negative", t.startswith("-")),
        ("digits", F.regexp_extract(t, LEADING_DIGITS_PATTERN, 1)),
        ("fraction", F.substring(F.substring_index(t, ".", -1), 1, 1)),
        ("has_point", F.instr(t, ".") > 0),
    ]


def number_from_parts(text: Column, parts: dict[str, Column], precision: int) -> NumberCheck:
    """Second stage: round half away from zero, check the digit count, convert."""
    if not 1 <= precision <= 9:
        raise ValueError("precision must be between 1 and 9 to fit an int")
    digits = parts["digits"]
    carry = F.when(parts["has_point"] & (parts["fraction"] >= F.lit("5")), F.lit(1)).otherwise(F.lit(0))
    short_enough = F.length(digits) <= F.lit(precision)
    magnitude = F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0)) + carry
    ok = parts["decimal"] & short_enough & (magnitude < F.lit(10**precision))
    signed = F.when(parts["negative"], -magnitude).otherwise(magnitude)
    value = F.when(text.isNotNull() & ok, signed.cast("int"))
    failed = text.isNotNull() & ~F.coalesce(ok, F.lit(False))
    return NumberCheck(value=value, failed=failed)


def number_check(text: Column, precision: int) -> NumberCheck:
    """Convert text to NUMBER(precision) as an int; NULL text passes as NULL.

    A single expression, for use on a handful of columns; table conversions stage it
    through :func:`number_parts` so the regular expressions run once per value.
    """
    parts = dict(number_parts(strip_spaces(text), precision))
    return number_from_parts(text, parts, precision)
