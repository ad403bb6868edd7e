"""Jobs that process raw texts and their language model replies (``raw_texts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.operators.inference import ModelLoader
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.replies import conform, grounding, prompting
from billsieve.session import output_folder
from billsieve.sources.folders import read_raw_texts
from billsieve.sources.tables import write_table


def _load_raw_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_raw_texts(spark, data_dir))


def generate_model_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    language_model: ModelLoader,
) -> DataFrame:
    """Prompt the given language model to fill the template from each raw text, recording any failed calls."""
    return prompting.save_replies(
        _load_raw_texts(spark, data_dir), language_model, output_folder(spark, out_dir)
    )


def replies_to_invoice_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an invoice document for each parseable reply and return the status of each file."""
    conformed = conform.save_documents(
        _load_raw_texts(spark, data_dir), output_folder(spark, out_dir)
    )
    return conformed.drop("modified_at", "cleaned_text")


def extraction_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the replies without usable JSON, for debugging and retries."""
    return write_table(
        conform.dead_letters(_load_raw_texts(spark, data_dir)),
        output_folder(spark, out_dir),
        "dead_letters",
    )


def recover_nested_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover invoices that the shallow search misses because of deep nesting or braces inside strings."""
    return conform.recover_objects(_load_raw_texts(spark, data_dir))


def reply_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per field, how often the model's extracted value appears in the raw text."""
    return grounding.grounding_by_field(_load_raw_texts(spark, data_dir))
