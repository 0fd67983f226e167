"""Case-insensitive substring search terms, as used by every posting search.

A term matches a text when ``lower(text) LIKE '%' || lower(term) || '%'``.
``%`` and ``_`` inside the term stay wildcards, a backslash is an ordinary
character, nothing is trimmed, a null term or null text never matches and an
empty term matches every non-null text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_pattern(term: Column) -> Column:
    """The LIKE pattern for a term: lower-cased, backslashes doubled, wrapped in %."""
    escaped = F.replace(term, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), F.lower(escaped), F.lit("%"))


def matches_pattern(text: Column, pattern: Column) -> Column:
    """lower(text) LIKE pattern; null when either side is null."""
    return F.like(F.lower(text), pattern)


def term_matches(text: Column, term: Column, wildcards: bool = True) -> Column:
    """Whether ``text`` contains ``term`` under the search rules above.

    With ``wildcards=False`` the term is matched literally.
    """
    if wildcards:
        return matches_pattern(text, search_pattern(term))
    return F.contains(F.lower(text), F.lower(term))


def has_wildcards(term: Column) -> Column:
    """Whether a term holds a LIKE wildcard (% or _)."""
    return F.contains(term, F.lit("%")) | F.contains(term, F.lit("_"))


def lowered_term_matches(lowered_text: Column, term: Column, pattern: Column) -> Column:
    """Match an already lower-cased text against a term and its pattern.

    A term without wildcards is a plain substring test, which is much
    cheaper than a LIKE whose pattern changes from row to row (Spark
    compiles such a pattern into a regular expression per row).
    """
    return F.when(has_wildcards(term), F.like(lowered_text, pattern)).otherwise(
        F.contains(lowered_text, F.lower(term))
    )
