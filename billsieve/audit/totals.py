"""Validate each invoice file's total and build the labelled training table.

Totals are validated at the invoice level. The much larger line table is first aggregated to one row per
invoice, and its full rows are joined only once, as the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    try_divide,
    when,
)

from billsieve.functions.labels import label_name
from billsieve.functions.money import (
    expected_total,
    null_as_zero,
    round_cents,
    is_total_correct,
)
from billsieve.operators.draws import RandomOrder
from billsieve.operators.joins import join_lookups_salted
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.schemas import INVOICE_TOTALS, LINE_NUMERIC_FIELDS
from billsieve.sources.tables import write_table

TRAINING_COLUMNS = (
    "file_name",
    "invoice_number",
    "line_item_id",
    "description",
    *LINE_NUMERIC_FIELDS,
    *INVOICE_TOTALS,
    "corrected_total_amount",
    "saving_loss",
    "invoice_label",
    "label",
)


def _shortfall() -> Column:
    return greatest(col("corrected_total_amount") - col("total_amount"), lit(0.0))


def prepare_invoice_totals(invoices: DataFrame) -> DataFrame:
    """Select invoice identifiers and totals, fill nulls with '' or 0, and add ``corrected_total_amount``."""
    filled = invoices.select(
        "invoice_id", "file_name", "invoice_number", *INVOICE_TOTALS
    ).fillna("")
    return filled.fillna(0.0, INVOICE_TOTALS).withColumn(
        "corrected_total_amount", round_cents(expected_total())
    )


def join_lines_to_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Fill nulls in ``lines`` with '' or 0, then inner join to ``invoices`` on ``invoice_id``."""
    filled = lines.fillna("").fillna(0.0, LINE_NUMERIC_FIELDS)
    return join_lookups_salted(
        filled, "line_item_id", (invoices, ["invoice_id"]), how="inner"
    )


def audit_files(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one audit row per file that has lines, even if reloads stored it as several invoices.

    The totals and ``is_wrong`` come from the invoice with the file's first line. ``saving_loss`` is the
    maximum shortfall across the file's invoices, and ``all_add_up`` is true if all their totals are correct.
    """
    line_stats = lines.groupBy("invoice_id").agg(
        count("*").alias("lines"), F.min("line_item_id").alias("first_line")
    )
    return (
        prepare_invoice_totals(invoices)
        .join(line_stats, "invoice_id")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            min_by("total_amount", "first_line").alias("total_amount"),
            min_by("corrected_total_amount", "first_line").alias(
                "corrected_total_amount"
            ),
            min_by(~is_total_correct(), "first_line").alias("is_wrong"),
            F.max(_shortfall()).alias("saving_loss"),
            bool_and(is_total_correct()).alias("all_add_up"),
        )
    )


def save_training_table(
    lines: DataFrame,
    invoices: DataFrame,
    out_dir: str,
    corrected_percent: int = 60,
    seed: int = 42,
) -> DataFrame:
    """Correct a random ``corrected_percent`` of the files with incorrect totals and write ``training_lines``.

    Each line's ``saving_loss`` and file-level label reflect the totals after correction.
    """
    spark = lines.sparkSession
    files = checkpoint(
        audit_files(lines, invoices).select(
            "file_name", "is_wrong", "all_add_up", "saving_loss"
        )
    )
    invalid_files = files.filter(~col("all_add_up"))
    candidates = RandomOrder(
        invalid_files.filter("is_wrong"), "file_name", "correction", seed
    )
    sample_size = candidates.size * corrected_percent // 100
    is_sampled = col("is_wrong") & candidates.among_first(sample_size)
    correction_flags = invalid_files.select(
        "file_name", is_sampled.alias("is_corrected")
    )

    is_corrected = col("is_corrected")
    total = when(is_corrected, col("corrected_total_amount")).otherwise(
        col("total_amount")
    )
    is_already_valid = is_corrected.isNull()
    label = label_name(is_already_valid | is_corrected)
    audited = (
        join_lookups_salted(
            prepare_invoice_totals(invoices),
            "invoice_id",
            (correction_flags, ["file_name"]),
        )
        .withColumn("total_amount", total)
        .withColumns(
            {"saving_loss": _shortfall(), "invoice_label": label, "label": label}
        )
    )
    training_lines, loss_summary = run_concurrently(
        spark,
        lambda: write_table(
            join_lines_to_invoices(lines, audited).selectExpr(*TRAINING_COLUMNS),
            out_dir,
            "training_lines",
        ),
        summarise_losses(
            files.withColumn(
                "saving_loss", when(is_sampled, 0.0).otherwise(col("saving_loss"))
            )
        ).first,
    )
    write_metrics(
        spark,
        out_dir,
        "training_lines",
        wrong_files=candidates.size,
        corrected_files=sample_size,
        **loss_summary.asDict(),
    )
    return training_lines


def summarise_losses(training_lines: DataFrame) -> DataFrame:
    """Return a single-row loss summary of labelled lines, counting each file once at its maximum loss."""
    loss = col("loss")
    file_count = count("*")
    loss_file_count = count_if(loss > 0)
    total_loss = null_as_zero(F.sum(loss))
    return (
        training_lines.groupBy("file_name")
        .agg(F.max("saving_loss").alias("loss"))
        .agg(
            file_count.alias("files"),
            loss_file_count.alias("files_with_loss"),
            total_loss.alias("total_loss"),
            try_divide(total_loss, file_count).alias("mean_loss"),
            try_divide(total_loss, loss_file_count).alias("mean_loss_when_lost"),
            F.max(loss).alias("max_loss"),
        )
    )
