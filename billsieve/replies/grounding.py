"""Check whether the values extracted by a model are grounded in its source text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    contains,
    count,
    count_if,
    explode,
    format_string,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from billsieve.documents.template import LEAF_PATHS, build_template_shape
from billsieve.functions.nested import text_map
from billsieve.functions.strict_json import JSON_TYPE, TEXT
from billsieve.replies.conform import parse_replies

_THOUSANDS_SEPARATOR = r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))"
_TOKEN = r"[0-9]++\.[0-9]++|[\p{L}\p{N}]++"
_TRAILING_ZEROS = r"(?:\.|(\.[0-9]*[1-9]))0++(?= )"


def _tokenize(text: str) -> Column:
    """Normalise text to lowercase word and number tokens surrounded by spaces. '1,204.50' becomes the token '1204.5'."""
    normalised = regexp_replace(lower(text), _THOUSANDS_SEPARATOR, "")
    tokens = regexp_extract_all(normalised, lit(_TOKEN), 0)
    return regexp_replace(
        format_string(" %s ", array_join(tokens, " ")), _TRAILING_ZEROS, "$1"
    )


def grounding_by_field(raw_texts: DataFrame) -> DataFrame:
    """Count, per template field, the answers that populate it and how many of those values occur in the raw text.

    A value matches if its tokens appear whole and in sequence in the text, ignoring case and punctuation.
    The bank's state must follow its city, because other addresses share the same few state codes. A low match rate
    suggests that the model hallucinates or rewrites the field.
    """
    leaf_cols = {name: col(f"answer.{path}") for name, path in LEAF_PATHS.items()}
    city_state = when(
        leaf_cols["bank_state"].rlike(_TOKEN),
        concat_ws(" ", leaf_cols["bank_city"], leaf_cols["bank_state"]),
    )
    values = text_map(leaf_cols | {"bank_state": city_state})
    value_count = count("*")
    match_count = count_if(contains("source", "value"))
    return (
        parse_replies(raw_texts, build_template_shape(TEXT, JSON_TYPE))
        .filter(isnotnull("answer"))
        .withColumn("source", _tokenize("raw_text"))
        .select("source", explode(values).alias("field", "value"))
        .filter(col("value").rlike(_TOKEN))
        .withColumn("value", _tokenize("value"))
        .groupBy("field")
        .agg(
            value_count.alias("stated"),
            match_count.alias("found_in_text"),
            (match_count / value_count).alias("found_share"),
        )
    )
