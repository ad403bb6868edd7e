"""Streaming jobs that process all available input and return the table they maintain.

The input may be a Parquet table, a document folder or another job's output. When rerun with the same ``out_dir``,
a job processes only new input. To run a stream continuously, call ``start`` on the corresponding stream class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billsieve.ledger.star import describe_invoices
from billsieve.ledger.store import read_ledger_tables
from billsieve.lookup.answers import read_index
from billsieve.model.classifier import (
    DECISION_THRESHOLD,
    LossModel,
    resolve_or_train_model,
)
from billsieve.model.text_vectors import TextModel
from billsieve.session import checkpoint, output_folder
from billsieve.sources import files
from billsieve.sources.schemas import BANK_FIELDS, INVOICE_TOTALS
from billsieve.sources.versions import current_version, new_version
from billsieve.streaming.document_ledger import DocumentLedger
from billsieve.streaming.documents import CurrentLines, DailyLoss
from billsieve.streaming.ledger import DuplicateAlerts, StarSchemaLoader
from billsieve.streaming.lookups import LookupAnswers
from billsieve.streaming.replies import ReplyStatus
from billsieve.streaming.scoring import LineScoring


def stream_invoice_file_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the line items of each document's latest version."""
    stream = CurrentLines(spark, f"{output_folder(spark, out_dir)}/current_lines")
    return stream.catch_up_with(data_dir, "invoice_files").current("lines")


def stream_daily_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate document counts, incorrect-total counts and loss by day."""
    stream = DailyLoss(spark, f"{output_folder(spark, out_dir)}/daily_loss")
    return stream.catch_up_with(data_dir, "invoice_files").current("daily")


def stream_reply_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert incoming model replies to documents and maintain daily counts per status."""
    stream = ReplyStatus(spark, f"{output_folder(spark, out_dir)}/reply_status")
    return stream.catch_up_with(data_dir, "raw_texts").current("daily")


def stream_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming export rows into a star schema; return each invoice with its vendor, customer and line count."""
    stream = StarSchemaLoader(spark, f"{output_folder(spark, out_dir)}/star_load")
    ledger = stream.catch_up_with(data_dir, "flat_lines").ledger()
    keys = "invoice_number", "invoice_id", "vendor_id", "customer_id", "file_name"
    party_columns = "vendor_name", "customer_name", "customer_address"
    return describe_invoices(ledger).select(
        *keys, *party_columns, "total_amount", "line_count"
    )


def stream_documents_to_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and modified documents into a star schema and return its invoices."""
    stream = DocumentLedger(spark, f"{output_folder(spark, out_dir)}/document_ledger")
    ledger = stream.catch_up_with(data_dir, "invoice_files").ledger(
        without=(*BANK_FIELDS, "notes", "terms")
    )
    # Checkpoint because describe_invoices reads the invoices twice: to detect skewed party keys, then to join.
    ledger = ledger._replace(invoices=checkpoint(ledger.invoices))
    keys = "invoice_number", "invoice_id", "vendor_id", "customer_id", "file_name"
    dates = [col(name).cast("date") for name in ("invoice_date", "due_date")]
    party_columns = "vendor_name", "customer_name", "customer_address"
    return describe_invoices(ledger).select(
        *keys, *dates, *party_columns, *INVOICE_TOTALS, "line_count", "amount_sum"
    )


def stream_duplicate_invoice_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each incoming file with a duplicate invoice number."""
    (invoices,) = read_ledger_tables(spark, data_dir, "invoices")
    stream = DuplicateAlerts(
        spark, f"{output_folder(spark, out_dir)}/duplicate_alerts", invoices
    )
    return (
        stream.catch_up_with(data_dir, "flat_lines").current("alerts").drop("revision")
    )


def stream_lookup_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Answer incoming lookup requests and maintain hourly counts per status."""
    index = read_index(spark, data_dir, predictions_dir)
    stream = LookupAnswers(
        spark, f"{output_folder(spark, out_dir)}/lookup_answers", index
    )
    return stream.catch_up_with(data_dir, "lookup_requests").current("hourly")


def stream_line_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    text_model: TextModel | None = None,
    pass_mark: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score incoming ledger lines and maintain a review flag per invoice.

    Without ``model_dir``, the first run trains a model. Later runs in the same ``out_dir`` are pinned to the first
    run's model version and decision threshold (``pass_mark``), even if the model has since been retrained.
    """
    out_dir = output_folder(spark, out_dir)
    folder = f"{out_dir}/line_scoring"
    settings_dir = f"{out_dir}/line_scoring/settings"
    if current_version(spark, settings_dir) is None:
        settings = {
            "model": resolve_or_train_model(
                spark, data_dir, out_dir, model_dir, text_model
            ),
            "pass_mark": pass_mark,
        }
        with new_version(spark, settings_dir) as version_dir:
            files.write_json(spark, f"{version_dir}/scoring.json", settings)
    pinned = files.read_json(
        spark, f"{current_version(spark, settings_dir)}/scoring.json"
    )
    model = LossModel.load(spark, pinned["model"], text_model)
    stream = LineScoring(
        spark,
        folder,
        model,
        *read_ledger_tables(spark, data_dir, "invoices"),
        pinned["pass_mark"],
    )
    return stream.catch_up_with(data_dir, "ledger_lines").current("flags")
