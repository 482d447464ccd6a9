"""Text normalisation and category flattening."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space of any kind: spaces, tabs, newlines and Unicode spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``F.trim`` keeps tabs)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_city(col: Column) -> Column:
    """City compared ignoring case and outer white space; null stays null."""
    return F.lower(strip_outer(col))


def normalize_state(col: Column) -> Column:
    """State trimmed of outer white space and upper-cased; null stays null."""
    return F.upper(strip_outer(col))


# A whole JSON array of strings, and nothing else.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_ARRAY = rf"(?s)^\s*\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*+)?\]\s*$"


def flatten_categories(col: Column) -> Column:
    """Categories as one text value.

    A JSON array of strings becomes its elements joined by ``', '`` in order and
    an empty array becomes null; any other text is kept unchanged, also one that only
    begins like an array.
    """
    as_array = F.when(strip_outer(col).rlike(_STRING_ARRAY), F.from_json(col, "array<string>"))
    return (F.when(as_array.isNull(), col)
            .when(F.size(as_array) > 0, F.array_join(as_array, ", ")))


def category_matches(flat: Column, pattern: str) -> Column:
    """Case-insensitive, unanchored regex search; null never matches."""
    return F.coalesce(flat.rlike("(?i)" + pattern), F.lit(False))


def split_categories(flat: Column) -> Column:
    """Distinct lower-cased categories of a flattened list, empty parts dropped."""
    parts = F.transform(F.split(flat, ","), lambda p: F.lower(strip_outer(p)))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))
