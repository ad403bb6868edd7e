"""Extract the JSON object from a reply that may also contain prose and code fences.

All regex quantifiers are possessive. The JVM would otherwise recurse once per character and
overflow its stack on a long reply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    instr,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    struct,
    substr,
    when,
)

from billsieve.functions.nested import let
from billsieve.functions.text import strip, remove_substrings

_SHALLOW_OBJECT = r"\{(?:[^{}]++|\{[^{}]*+\})*+\}"

# Matches up to and including the next brace outside a string literal.
_UP_TO_BRACE = r'(?s)\G(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+[{}]'


def strip_code_fences(reply: Column | str) -> Column:
    """Remove Markdown code fences and surrounding whitespace from the reply."""
    return strip(remove_substrings(reply, "```json", "```"))


def extract_shallow_object(text: Column | str) -> Column:
    """Extract the first balanced brace block with at most one nested level, or null. Braces inside strings count too.

    This matches the template's nesting depth. For a deeper object, only an inner block is returned.
    """
    return regexp_substr(text, lit(_SHALLOW_OBJECT))


def extract_balanced_object(text: Column) -> Column:
    """Extract from the first '{' to its matching '}' at any depth, ignoring braces in strings; null if there is no pair."""

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["depth"] + when(segment.endswith("{"), 1).otherwise(-1)
        next_state = struct(
            depth.alias("depth"), (state["length"] + length(segment)).alias("length")
        )
        return when(state["depth"] > 0, next_state).otherwise(state)

    def extract_to_closing_brace(remainder: Column) -> Column:
        initial_state = struct(lit(1).alias("depth"), lit(0).alias("length"))
        segments = regexp_extract_all(remainder, lit(_UP_TO_BRACE), 0)
        body = aggregate(
            segments,
            initial_state,
            update_state,
            lambda state: when(state["depth"] == 0, left(remainder, state["length"])),
        )
        return concat(lit("{"), body)

    start = instr(text, "{")
    return when(start > 0, let(substr(text, start + 1), extract_to_closing_brace))
