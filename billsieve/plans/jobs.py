"""Jobs that run complete pipeline stages and return a summary of their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from billsieve.evaluation.publishing import (
    AUDITED_PREDICTIONS_SCHEMA,
    read_published_predictions,
)
from billsieve.functions.money import null_as_zero
from billsieve.ledger.star import describe_invoices
from billsieve.ledger.store import read_ledger_tables
from billsieve.lookup.answers import InvoiceIndex, save_answers
from billsieve.model.text_vectors import TextModel
from billsieve.operators.inference import ModelLoader
from billsieve.operators.joins import join_lookups_salted
from billsieve.plans import stages
from billsieve.plans.resume import run_with_resume
from billsieve.session import checkpoint, output_folder
from billsieve.sources.files import write_metrics
from billsieve.sources.folders import input_path, read_invoice_files
from billsieve.sources.schemas import INVOICE_TOTALS
from billsieve.sources.tables import read_with_inferred_schema, read_table


def run_preprocessing_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ocr_engine: ModelLoader,
    language_model: ModelLoader,
) -> DataFrame:
    """Convert a sample of the scans to invoice documents using the given OCR engine and language model."""
    conformed = stages.preprocessing_stage(
        spark, data_dir, output_folder(spark, out_dir), ocr_engine, language_model
    )
    return conformed.drop("modified_at", "cleaned_text")


def run_database_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the invoice documents into a ledger and return each stored invoice with its parties and line totals."""
    ledger = stages.database_stage(spark, data_dir, output_folder(spark, out_dir))
    date_cols = [col(name).cast("date") for name in ("invoice_date", "due_date")]
    party_cols = "vendor_id", "vendor_name", "customer_id", "customer_name"
    return describe_invoices(ledger).select(
        "invoice_id",
        "invoice_number",
        "file_name",
        *date_cols,
        *party_cols,
        *INVOICE_TOTALS,
        "line_count",
        "amount_sum",
    )


def merge_documents_into_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Flatten and clean the documents, merge new records into a ledger, and return the outcome for each file.

    The ledger is stored in ``out_dir`` and initialised as a working copy of ``ledger_dir`` (default: ``data_dir``).
    """
    return stages.merge_stage(
        spark, data_dir, output_folder(spark, out_dir), ledger_dir or data_dir
    )


def run_model_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Audit the ledger, train and evaluate; return each line with its split and, for test rows, its prediction."""
    out_dir = output_folder(spark, out_dir)
    stages.model_stage(spark, data_dir, out_dir, text_model)
    audit_cols = (
        "line_item_id",
        "file_name",
        "corrected_total_amount",
        "total_amount",
        "saving_loss",
        "label_num",
        "split",
    )
    predictions = read_with_inferred_schema(spark, out_dir, "scored_lines").select(
        "line_item_id", "pred_prob", "pred_label"
    )
    return (
        read_with_inferred_schema(spark, out_dir, "splits")
        .select(*audit_cols)
        .join(predictions, "line_item_id", "left")
    )


def run_documents_to_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Load the documents, audit, train, publish predictions to ``target``, and answer lookups from the published file.

    Returns each lookup request with its matching audited prediction. A stage failure aborts the run.
    """
    out_dir = output_folder(spark, out_dir)
    target = target or f"{out_dir}/reports"
    stages.database_stage(spark, data_dir, out_dir)
    stages.model_stage(spark, out_dir, out_dir, target=target)
    published = checkpoint(
        read_published_predictions(spark, target, AUDITED_PREDICTIONS_SCHEMA)
    )
    requests = read_table(spark, data_dir, "lookup_requests").select(
        "request_id", "requested_name"
    )
    answers = save_answers(
        requests,
        InvoiceIndex.of(read_invoice_files(spark, data_dir), published),
        out_dir,
    )

    audit_cols = (
        "total_amount",
        "corrected_total_amount",
        "saving_loss",
        "invoice_label",
        "label",
        "pred_prob",
    )
    matches = published.selectExpr(
        "file_name AS matched_file", "line_item_id", *audit_cols
    )
    enriched = join_lookups_salted(answers, "request_id", (matches, ["line_item_id"]))
    return enriched.select(
        "request_id",
        "file_name",
        "status",
        *matches.columns,
        "predicted_label",
        "actual_label",
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages from recorded replies to reports; return each invoice with its audit results and mean score.

    A rerun with the same ``out_dir`` executes only the stages that are incomplete or stale.
    """
    out_dir = output_folder(spark, out_dir)
    pipeline = {
        "extraction": stages.extraction_stage,
        "database": stages.database_stage,
        "model": stages.model_stage,
    }
    executed = run_with_resume(
        spark, pipeline, data_dir, input_path(spark, data_dir, "raw_texts"), out_dir
    )
    write_metrics(
        spark,
        out_dir,
        "stages",
        ran=executed,
        skipped=[name for name in pipeline if name not in executed],
    )

    (invoices,) = read_ledger_tables(spark, f"{out_dir}/database", "invoices")
    audit_aggs = [
        F.max(name).alias(name) for name in ("corrected_total_amount", "saving_loss")
    ]
    splits = read_with_inferred_schema(spark, f"{out_dir}/model", "splits")
    file_stats = splits.groupBy("file_name", "split").agg(
        count("*").alias("line_count"), *audit_aggs
    )
    scored_lines = read_table(spark, f"{out_dir}/model", "scored_lines")
    scores = scored_lines.groupBy("file_name").agg(
        avg("pred_prob").alias("mean_pred_prob")
    )
    # Each document has one invoice number, so file_name is a unique join key for invoices in a fresh ledger.
    enriched = invoices.join(file_stats, "file_name").join(scores, "file_name", "left")
    return enriched.select(
        "invoice_id",
        "invoice_number",
        "file_name",
        "line_count",
        null_as_zero("total_amount").alias("stored_total"),
        "corrected_total_amount",
        "saving_loss",
        "split",
        "mean_pred_prob",
    )
