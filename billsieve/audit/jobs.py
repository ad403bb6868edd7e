"""Jobs that audit the ledger, or the labelled lines (``training_lines``) of an earlier audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billsieve.audit import lines, losses, totals
from billsieve.functions.labels import label_name
from billsieve.ledger.store import read_ledger_tables
from billsieve.session import output_folder
from billsieve.sources.tables import read_table


def audit_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct 60% of the files with an incorrect total and write every line with its remaining loss and label."""
    ledger_tables = read_ledger_tables(spark, data_dir, "lines", "invoices")
    return totals.save_training_table(*ledger_tables, output_folder(spark, out_dir))


def invoice_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored file's total and report its loss without applying corrections."""
    files = totals.audit_files(
        *read_ledger_tables(spark, data_dir, "lines", "invoices")
    )
    return files.withColumn("invoice_label", label_name(col("all_add_up"))).drop(
        "all_add_up"
    )


def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the losses in an audited dataset, counting each file once."""
    return totals.summarise_losses(read_table(spark, data_dir, "training_lines"))


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the arithmetic label against the training label."""
    return lines.crosstab_labels(read_table(spark, data_dir, "training_lines"))


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored lines that are incomplete or whose amount differs from quantity times unit price."""
    return lines.find_invalid_line_amounts(
        *read_ledger_tables(spark, data_dir, "lines")
    )


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored subtotal with the sum of the invoice's lines."""
    return lines.reconcile_subtotals(
        *read_ledger_tables(spark, data_dir, "invoices", "lines")
    )


def total_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incorrect totals by cause and sum their losses and overcharges."""
    return losses.summarise_error_causes(
        *read_ledger_tables(spark, data_dir, "invoices")
    )


def vendor_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by the total loss on their invoices."""
    return losses.rank_vendors(
        *read_ledger_tables(spark, data_dir, "invoices", "vendors")
    )


def monthly_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed amounts and losses by month."""
    return losses.monthly_trend(*read_ledger_tables(spark, data_dir, "invoices"))


def top_loss_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vendor's top ten invoices by loss."""
    return losses.worst_invoices(
        *read_ledger_tables(spark, data_dir, "invoices", "vendors", "customers")
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's median, 90th and 99th percentile of loss."""
    return losses.loss_quantiles(*read_ledger_tables(spark, data_dir, "invoices"))
