"""Strict parsers for feed text: calendar days and decimal measures.

Spark's plain casts are too lenient for feed data (``cast('2026' as date)``
works, ``cast('1d' as double)`` gives 1.0, padded numbers are accepted), so
each parser checks the text's shape first and only then converts it with a
``try_`` function, which yields null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.text import _col, strip

# Year-month-day with a four-digit year and one- or two-digit month and day.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Exactly YYYY-MM-DD, as typed into the dashboard's date picker.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; or NaN / infinity in any letter case.
MEASURE_PATTERN = (
    r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))\z"
)
# A JSON integer or a string of digits, as the feed's row total must be.
DIGITS_PATTERN = r"^[0-9]+\z"


def parse_day(c: str | Column) -> Column:
    """Trimmed year-month-day text to a DATE; null unless it names a real calendar day."""
    s = strip(c)
    return F.when(s.rlike(DAY_PATTERN), s.try_cast("date"))


def parse_iso_day(c: str | Column) -> Column:
    """Untrimmed ``YYYY-MM-DD`` text to a DATE; null for anything else."""
    s = _col(c)
    return F.when(s.rlike(ISO_DAY_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_measure(c: str | Column) -> Column:
    """Untrimmed decimal text to a DOUBLE; null when the text is not a number."""
    s = _col(c)
    signed_nan = s.rlike(r"^[+-](?i:nan)\z")
    return F.when(
        s.rlike(MEASURE_PATTERN),
        F.coalesce(s.try_cast("double"), F.when(signed_nan, F.lit(float("nan")))),
    )


def is_day(c: str | Column) -> Column:
    return parse_day(c).isNotNull()


def is_measure(c: str | Column) -> Column:
    return parse_measure(c).isNotNull()
