"""Pipeline stages. Each reads from one directory and writes to another, so it can also run independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    format_string,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from billsieve.audit.totals import save_training_table
from billsieve.documents.flatten import save_flat_lines
from billsieve.evaluation.publishing import evaluate
from billsieve.exports.cleaning import save_clean_lines
from billsieve.functions.money import null_as_zero
from billsieve.functions.names import is_json_name
from billsieve.ledger.merge import merge_lines
from billsieve.ledger.star import ENTITIES, load_ledger
from billsieve.ledger.store import Ledger, read_ledger_tables, open_working_copy
from billsieve.model.classifier import train_and_save
from billsieve.model.text_vectors import TextModel
from billsieve.operators.inference import ModelLoader
from billsieve.operators.joins import join_lookups_salted
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.replies.conform import save_documents
from billsieve.replies.prompting import save_replies
from billsieve.scans.ocr import recognise_files, save_raw_texts
from billsieve.scans.sampling import publish_sample_to_store, save_sample_to_folders
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.folders import read_invoice_files, read_raw_texts
from billsieve.sources.tables import read_with_inferred_schema, read_table


def _save_and_list_samples(images: DataFrame, out_dir: str, percent: int) -> DataFrame:
    """Save the local and store samples and list their images under the paths they would have as files."""
    local_sample, store_sample = run_concurrently(
        images.sparkSession,
        lambda: save_sample_to_folders(images, out_dir, percent),
        lambda: publish_sample_to_store(images, out_dir, percent),
    )
    extension = when(col("folder") == "pdfs", "pdf").otherwise("png")
    local_path = format_string("data/raw/%s/%d.%s", "folder", "position", extension)
    local_files = local_sample.filter("folder IS NOT NULL").select(
        lit("local"), local_path, "image"
    )
    store_files = store_sample.filter("uploaded").select(lit("store"), "path", "image")
    listing = local_files.union(store_files).toDF("origin", "path", "bytes")
    return listing.withColumns(
        {"size_bytes": length("bytes"), "modified_at": current_timestamp()}
    )


def preprocessing_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    ocr_engine: ModelLoader,
    language_model: ModelLoader,
    percent: int = 1,
) -> DataFrame:
    """Convert ``scan_images`` to invoice documents: sample, run OCR, prompt the model twice and conform the replies.

    Each model's output is persisted before the next step reads it, to avoid paying for repeated inference.
    Returns the status of each file that was read.
    """
    files = _save_and_list_samples(
        read_table(spark, data_dir, "scan_images"), out_dir, percent
    )
    scan_files = recognise_files(ensure_parallelism(files), ocr_engine, out_dir)
    raw_texts = save_raw_texts(scan_files, out_dir, language_model)
    return save_documents(
        save_replies(ensure_parallelism(raw_texts), language_model, out_dir), out_dir
    )


def extraction_stage(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Convert the recorded replies in ``raw_texts`` to invoice documents and return the status of each file."""
    return save_documents(ensure_parallelism(read_raw_texts(spark, data_dir)), out_dir)


def _flatten_and_clean(invoice_files: DataFrame, out_dir: str) -> DataFrame:
    """Write the flattened and cleaned tables; return the cleaned lines with a (file name, position) sort key."""
    cleaned = save_clean_lines(save_flat_lines(invoice_files, out_dir), out_dir)
    return cleaned.withColumn("row_no", struct("file_name", "position"))


def database_stage(spark: SparkSession, data_dir: str, out_dir: str) -> Ledger:
    """Flatten and clean ``invoice_files`` and load them into the ledger."""
    return load_ledger(
        _flatten_and_clean(read_invoice_files(spark, data_dir), out_dir), out_dir
    )


def merge_stage(
    spark: SparkSession, data_dir: str, out_dir: str, ledger_dir: str
) -> DataFrame:
    """Merge ``invoice_files`` into the ledger in ``out_dir``, which is initialised from ``ledger_dir``.

    Returns the outcome for each file, with entity IDs and line statistics for files that reached the ledger.
    """
    invoice_files = read_invoice_files(spark, data_dir)
    store = open_working_copy(spark, ledger_dir, out_dir)
    lines = _flatten_and_clean(invoice_files, out_dir)
    id_cols = [entity.id for entity in ENTITIES]
    outcomes = (
        merge_lines(lines, store, out_dir, "amount")
        .groupBy(col("row_no.file_name").alias("file_name"), "action", *id_cols)
        .agg(
            count("line_item_id").alias("lines_added"),
            F.sum(when(isnotnull("line_item_id"), col("amount"))).alias("amount_sum"),
            F.min("line_item_id").alias("first_line_item_id"),
        )
    )
    totals = store.read("invoices").selectExpr(
        "invoice_id", "total_amount AS stored_total"
    )
    outcomes = join_lookups_salted(
        checkpoint(outcomes), "file_name", (totals, ["invoice_id"])
    )
    unreadable = read_with_inferred_schema(
        spark, out_dir, "unreadable_files"
    ).selectExpr("file_name", "'unreadable' AS fault")
    skip_reason = when(
        is_json_name("file_name"), coalesce("fault", lit("no_lines"))
    ).otherwise("ignored")
    file_names = invoice_files.select("file_name").distinct()
    return (
        file_names.join(unreadable, "file_name", "left")
        .join(outcomes, "file_name", "left")
        .select(
            "file_name",
            coalesce("action", skip_reason).alias("action"),
            *id_cols,
            "stored_total",
            *[null_as_zero(name).alias(name) for name in ("lines_added", "amount_sum")],
            "first_line_item_id",
        )
    )


def model_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    text_model: TextModel | None = None,
    target: str | None = None,
) -> DataFrame:
    """Audit and split the ledger, train and save a model, and write evaluation reports. Returns the summary metrics."""
    training = save_training_table(
        *read_ledger_tables(spark, data_dir, "lines", "invoices"), out_dir
    )
    train_and_save(training, out_dir, text_model)
    return evaluate(
        spark,
        trained_dir=out_dir,
        out_dir=out_dir,
        target=target,
        text_model=text_model,
    )
