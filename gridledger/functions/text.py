"""Text column expressions: Unicode-aware trimming, blank checks and literal search.

Everything here builds JVM-side column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The file, group, record and unit separators also count as white space when
# deciding whether a field is blank, as they do for Python's str.strip().
BLANK_EXTRA = "\x1c\x1d\x1e\x1f"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` leaves tabs and no-break spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """True when the value is null or nothing is left after removing surrounding white space.

    Text that begins with a visible ASCII character is known not to be blank without trimming it.
    """
    text = _col(c)
    stripped = F.btrim(text, F.lit(UNICODE_WHITE_SPACE + BLANK_EXTRA))
    return text.isNull() | (((text < "!") | (text >= "\x7f")) & (F.length(stripped) == 0))


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive literal substring test; '_' and '%' are plain characters."""
    return F.lower(_col(c)).contains(F.lit(term.lower()))


def normalize_search(term: str | None) -> str | None:
    """Trim a search term; None when nothing is left."""
    if term is None:
        return None
    stripped = term.strip()
    return stripped or None


def generator_key(facility: str | Column, generator: str | Column) -> Column:
    """``facility_generator``; null when either side is null (``concat_ws`` would skip it)."""
    return F.concat(_col(facility), F.lit("_"), _col(generator))
