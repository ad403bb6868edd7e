"""Conform model replies to the invoice template's exact schema and retain the failed records."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    replace,
    when,
)

from billsieve.documents.template import LEAF_PATHS, TEMPLATE, build_template_shape
from billsieve.functions.money import null_as_zero
from billsieve.functions.names import is_json_name
from billsieve.functions.strict_json import (
    KEYS,
    JSON_TYPE,
    RAW_JSON,
    TEXT,
    Shape,
    array_of,
    parse_object,
    combine_shapes,
)
from billsieve.functions.text import is_blank, null_as_empty
from billsieve.replies.search import (
    extract_balanced_object,
    extract_shallow_object,
    strip_code_fences,
)
from billsieve.session import run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.schemas import FLAT_TOTALS
from billsieve.sources.tables import observe_counts, write_table

TEXT_FIELDS = tuple(name for name in LEAF_PATHS if name not in FLAT_TOTALS)

_ANSWER_SHAPE = combine_shapes(
    keys=KEYS,
    invoice=build_template_shape(
        combine_shapes(text=TEXT, source=RAW_JSON), array_of(RAW_JSON)
    ),
)


def parse_replies(raw_texts: DataFrame, shape: Shape) -> DataFrame:
    """Parse each '.json' file's reply, adding its ``cleaned_text``, parsed ``answer`` and any ``failure`` reason."""
    has_text = ~is_blank("raw_text")
    failure_reason = (
        when(~col("asked"), "empty_text")
        .when(isnull("cleaned_text"), "no_reply")
        .when(isnull("candidate"), "no_json")
        .when(isnull("answer"), "bad_json")
    )
    return (
        raw_texts.filter(is_json_name("file_name"))
        .withColumns(
            {
                "asked": has_text,
                "cleaned_text": when(has_text, strip_code_fences("reply")),
            }
        )
        .withColumn("candidate", extract_shallow_object("cleaned_text"))
        .withColumn("answer", parse_object("candidate", shape))
        .withColumn("failure", failure_reason)
    )


def _fill_template(node: dict | list | str, path: str) -> Column:
    """Render a template node as JSON, populated from the parsed answer at ``path``."""
    if isinstance(node, dict):
        fields_format = ",".join(f"{json.dumps(key)}:%s" for key in node)
        return format_string(
            f"{{{fields_format}}}",
            *[_fill_template(child, f"{path}.{key}") for key, child in node.items()],
        )
    if isinstance(node, list):
        return concat_ws("", lit("["), array_join(path, ",", "null"), lit("]"))
    return coalesce(f"{path}.source", lit('""'))


def conform_replies(raw_texts: DataFrame) -> DataFrame:
    """Return each '.json' file's ``status`` and, if its reply contains a valid object, the conformed ``document``.

    The status is 'empty_text', 'no_reply', 'no_json' or 'bad_json' on failure, 'partial' if the
    parsed object has none of the template's keys, and 'processed' otherwise. The document's text
    fields are also returned as columns, and ``cleaned_text`` is retained for 'bad_json' replies.
    """
    is_parsed = isnotnull("answer")
    has_template_key = arrays_overlap("answer.keys", lit(list(TEMPLATE)))
    document_cols = {
        "document": _fill_template(TEMPLATE, "answer.invoice"),
        "line_count": null_as_zero(array_size("answer.invoice.line_items")),
        **{
            name: null_as_empty(f"answer.invoice.{LEAF_PATHS[name]}.text")
            for name in TEXT_FIELDS
        },
    }
    output_cols = {
        "status": coalesce(
            "failure", when(has_template_key, "processed").otherwise("partial")
        ),
        **{name: when(is_parsed, value) for name, value in document_cols.items()},
        "cleaned_text": when(col("failure") == "bad_json", col("cleaned_text")),
    }
    return (
        parse_replies(raw_texts, _ANSWER_SHAPE)
        .withColumns(output_cols)
        .select("file_name", "modified_at", *output_cols)
    )


def select_documents(conformed: DataFrame) -> DataFrame:
    """Select the documents from :func:`conform_replies` output, using the ``invoice_files`` schema."""
    return conformed.filter(isnotnull("document")).select(
        "file_name", "modified_at", col("document").alias("content")
    )


def select_bad_replies(conformed: DataFrame) -> DataFrame:
    """Select the replies from :func:`conform_replies` output that failed strict JSON parsing."""
    return conformed.filter(col("status") == "bad_json").select(
        "file_name", "modified_at", "cleaned_text"
    )


def save_documents(raw_texts: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``reply_status``, ``invoice_files`` and ``bad_replies`` tables, parsing each reply only once."""
    spark = raw_texts.sparkSession
    observed_df, observation = observe_counts(
        conform_replies(raw_texts), processed=count("document")
    )
    conformed = write_table(observed_df, out_dir, "reply_status")
    run_concurrently(
        spark,
        lambda: write_table(select_documents(conformed), out_dir, "invoice_files"),
        lambda: write_table(select_bad_replies(conformed), out_dir, "bad_replies"),
    )
    processed_count = observation.get["processed"]
    write_metrics(
        spark,
        out_dir,
        "reply_status",
        processed=processed_count,
        failed=observation.get["rows"] - processed_count,
    )
    return conformed


def dead_letters(raw_texts: DataFrame) -> DataFrame:
    """Return the full cleaned text and failure ``reason`` of each reply whose JSON object is missing or malformed."""
    return (
        parse_replies(raw_texts, JSON_TYPE)
        .filter(col("failure").isin("no_json", "bad_json"))
        .select(
            "file_name",
            replace("file_name", lit(".json"), lit("_raw.txt")).alias("debug_name"),
            col("failure").alias("reason"),
            "cleaned_text",
        )
    )


def recover_objects(raw_texts: DataFrame) -> DataFrame:
    """Extract each reply's JSON object at any nesting depth; ``recovered`` flags those the shallow search gets wrong."""
    text = col("text")
    candidate = col("found")
    is_json = isnotnull("kind")
    status = (
        when(~text.contains("{"), "no_json")
        .when(candidate.isNull(), "unclosed")
        .when(~is_json, "bad_json")
        .otherwise("ok")
    )
    return (
        raw_texts.filter(isnotnull("reply"))
        .select("file_name", strip_code_fences("reply").alias("text"))
        .withColumn("found", extract_balanced_object(text))
        .withColumn("kind", parse_object(candidate, JSON_TYPE))
        .select(
            "file_name",
            status.alias("status"),
            when(is_json, candidate).alias("json_text"),
            (is_json & ~candidate.eqNullSafe(extract_shallow_object(text))).alias(
                "recovered"
            ),
        )
    )
