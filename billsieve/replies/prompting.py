"""Prompt a language model to fill the invoice template from each raw text."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, isnull, when

from billsieve.documents.template import ITEM_FIELDS, TEMPLATE
from billsieve.functions.names import is_json_name
from billsieve.functions.text import is_blank
from billsieve.operators.inference import ModelLoader, run_model
from billsieve.sources.files import write_metrics
from billsieve.sources.tables import observe_counts, write_table

TEMPLATE_FILL_PROMPT = f"""\
Fill in this JSON template from the invoice below and answer with the JSON alone. Keep every key, use "" for \
what the invoice doesn't state, and give each line item its {", ".join(ITEM_FIELDS)} exactly as printed.

{json.dumps(TEMPLATE)}

%s
"""


def generate_replies(raw_texts: DataFrame, load_model: ModelLoader) -> DataFrame:
    """Generate a model ``reply`` for each file, returning the ``raw_texts`` columns plus ``status`` and ``error``.

    Inference is skipped for files with status 'ignored' (no '.json' extension) or 'empty_text'. All
    other files are 'answered', or 'failed' with a null reply.
    """
    skip_reason = when(~is_json_name("file_name"), "ignored").when(
        is_blank("raw_text"), "empty_text"
    )
    prompt = when(skip_reason.isNull(), format_string(TEMPLATE_FILL_PROMPT, "raw_text"))
    return raw_texts.withColumn("call", run_model(prompt, load_model)).select(
        "file_name",
        "modified_at",
        "raw_text",
        col("call.output").alias("reply"),
        skip_reason.when(isnull("call.output"), "failed")
        .otherwise("answered")
        .alias("status"),
        col("call.error").alias("error"),
    )


def save_replies(
    raw_texts: DataFrame, load_model: ModelLoader, out_dir: str
) -> DataFrame:
    """Write the replies to a ``raw_texts`` table so that downstream steps never rerun inference."""
    status_counts = {
        status: count_if(col("status") == status)
        for status in ("answered", "failed", "empty_text", "ignored")
    }
    replies, observation = observe_counts(
        generate_replies(raw_texts, load_model), **status_counts
    )
    saved = write_table(replies, out_dir, "raw_texts")
    write_metrics(raw_texts.sparkSession, out_dir, "model_replies", **observation.get)
    return saved
