"""Measure expressions: the guarded outage percentage and one-decimal display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.text import _col

# Veltkamp splitting constant 2**27 + 1, used to compute x * 10 without error.
_SPLIT = 134217729.0


def safe_percent(outage: str | Column, capacity: str | Column) -> Column:
    """0.0 when capacity is 0, else outage / capacity * 100; not rounded or clamped."""
    cap = _col(capacity)
    return F.when(cap == 0, F.lit(0.0)).otherwise(_col(outage) / cap * F.lit(100.0))


def one_decimal(c: str | Column) -> Column:
    """A double as text with exactly one decimal, like JavaScript's ``toFixed(1)``.

    The double's exact binary value is rounded to the nearest tenth, an exact
    half away from zero, so 0.15 (really 0.1499...) gives '0.1' and 0.25 gives
    '0.3'. ``format_number`` and ``format_string`` round the shortest decimal
    form instead and get such cases wrong. The product x * 10 is split into a
    rounded part and its exact error (Dekker's two-product), so the half-way
    test is exact while staying plain double arithmetic inside generated code.
    A negative value keeps its sign even when it rounds to zero. No thousands
    separators.
    """
    x = _col(c)
    a = F.abs(x)
    t = a * F.lit(10.0)
    split = a * F.lit(_SPLIT)
    a_hi = split - (split - a)
    a_lo = a - a_hi
    err = (a_hi * F.lit(10.0) - t) + a_lo * F.lit(10.0)
    n = F.floor(t)
    half = n + F.lit(0.5)
    up = (t > half) | ((t == half) & (err >= 0))
    tenths = (n + F.when(up, F.lit(1)).otherwise(F.lit(0))).try_cast("bigint")
    digits = F.concat(
        ((tenths - tenths % 10) / 10).cast("bigint").cast("string"),
        F.lit("."),
        (tenths % 10).cast("string"),
    )
    # ten times a large double is no longer exact, but from 2^49 on its fraction
    # is in eighths, whose tenths are
    eighths = F.floor((a - F.floor(a)) * 10 + F.lit(0.5)).cast("string")
    large = F.when(a < 2.0**63, F.concat(a.try_cast("bigint").cast("string"), F.lit("."), eighths)).otherwise(F.format_string("%.1f", a))
    digits = F.when(a >= 2.0**49, large).otherwise(digits)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x < 0, F.concat(F.lit("-"), digits))
        .otherwise(digits)
    )


def percent_text(c: str | Column) -> Column:
    """One-decimal text followed by a percent sign."""
    return F.concat(one_decimal(c), F.lit("%"))
