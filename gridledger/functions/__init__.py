"""Column expressions shared by every operator."""

from gridledger.functions.measures import one_decimal, percent_text, safe_percent
from gridledger.functions.parse import is_day, is_measure, parse_day, parse_iso_day, parse_measure
from gridledger.functions.text import contains_ci, generator_key, is_blank, normalize_search, strip

__all__ = [
    "contains_ci",
    "generator_key",
    "is_blank",
    "is_day",
    "is_measure",
    "normalize_search",
    "one_decimal",
    "parse_day",
    "parse_iso_day",
    "parse_measure",
    "percent_text",
    "safe_percent",
    "strip",
]
