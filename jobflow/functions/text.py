"""Text normalisation used by grouping keys and similarity features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace at either end of a text (the built-in trim removes only spaces).
_SURROUNDING_WS = r"(?U)^\s+|\s+$"
# Maximal runs of Unicode letters or decimal digits.
_WORD = r"[\p{L}\p{Nd}]+"


def strip_ws(text: Column) -> Column:
    """Remove surrounding whitespace of any kind, newlines and tabs included."""
    return F.regexp_replace(text, _SURROUNDING_WS, "")


def search_key(text: Column) -> Column:
    """Lower-cased text without surrounding whitespace, to group search terms."""
    return strip_ws(F.lower(text))


def words(text: Column) -> Column:
    """The words of a text, lower-cased: maximal runs of letters or digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)
