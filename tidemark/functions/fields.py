"""Validation and conversion of JSON field text.

Message fields arrive as text (see ``schemas``).  A decimal number is an
optional sign, digits with an optional fraction (or a bare fraction) and an
optional exponent; anything else, ``NaN`` and ``Infinity`` included, is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"
INTEGER = r"^-?[0-9]+\z"


def number_or_null(text: Column) -> Column:
    """Nearest double of a decimal-number text, else null (may be infinite
    when the text overflows; see ``is_finite``)."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """True for a non-null, finite double."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & (F.abs(v) < F.lit(float("inf")))


def epoch_seconds_timestamp(text: Column) -> Column:
    """Epoch-seconds text to a timestamp rounded to the nearest microsecond.

    The value is read as an exact decimal and rounded half up; values that are
    not finite numbers or fall outside the timestamp range give null.
    """
    dec = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,12)"))
    micros = F.round(dec * F.lit(1_000_000), 0).try_cast("long")
    return F.timestamp_micros(micros)


def epoch_millis_timestamp(text: Column) -> Column:
    """Epoch-milliseconds text made only of digits to a timestamp; else null."""
    ms = F.when(text.rlike(DIGITS), text.try_cast("long"))
    ok = ms < F.lit(9_223_372_036_854_775)
    return F.when(ok, F.timestamp_millis(ms))


def integer_or_null(text: Column) -> Column:
    """A 64-bit integer from integer text, null otherwise."""
    return F.when(text.rlike(INTEGER), text.try_cast("long"))
