"""String cleaning functions with Unicode-aware whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Code points with the Unicode White_Space property.
_SPACE_CODES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
_SPACE_CODES += (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _SPACE_CODES))

# Matches any whitespace run except a single ASCII space, so normalized text needs no replacements.
_IRREGULAR_WHITESPACE = r"(?U)\s(?:\s+|(?<! ))"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_as_null_with_cse(expr: Column) -> Column:
    """Variant of :func:`empty_as_null` for an expensive expression in a wide projection.

    Testing the expression twice triggers common subexpression elimination (CSE), so Spark generates a separate
    method for it. Inlining twenty of them would make the whole-stage codegen method too large for the JVM to compile.
    """
    return when(isnotnull(expr) & (expr != ""), expr)


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or whitespace-only."""
    return null_as_empty(strip(text)) == ""


def clean_text(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning null if the result is empty."""
    return empty_as_null_with_cse(
        trim(regexp_replace(text, lit(_IRREGULAR_WHITESPACE), lit(" ")))
    )


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``; null if there is no match or the group is empty."""
    return empty_as_null(regexp_extract(text, pattern, group))
