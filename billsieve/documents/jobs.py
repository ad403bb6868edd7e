"""Jobs that process the folder of invoice documents (``invoice_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.documents import flatten, profiling, validation
from billsieve.documents.versions import get_latest_documents
from billsieve.session import output_folder
from billsieve.sources.folders import read_invoice_files


def flatten_invoice_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest documents as a flat table of line items, quarantining unreadable files."""
    return flatten.save_flat_lines(
        read_invoice_files(spark, data_dir), output_folder(spark, out_dir)
    )


def validate_invoice_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the latest version of each file and write accepted and unreadable files to separate partitions."""
    validated = validation.save_validated_files(
        read_invoice_files(spark, data_dir), output_folder(spark, out_dir)
    )
    return validated.select(
        "file_name", "status", "versions", "line_count", "missing_fields"
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion metrics: deliveries by outcome, including duplicates, and loaded line items."""
    return validation.count_deliveries(
        validation.validate_files(read_invoice_files(spark, data_dir))
    )


def discover_flat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of the vendor, buyer, totals and bank sections by JSON type."""
    return profiling.profile_column_types(
        get_latest_documents(read_invoice_files(spark, data_dir))
    )


def extra_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of fields that aren't in the template, such as currency or shipping address."""
    return profiling.find_extra_fields(
        get_latest_documents(read_invoice_files(spark, data_dir))
    )


def tax_breakdown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum itemised invoice taxes by tax name."""
    return profiling.itemised_tax_totals(
        get_latest_documents(read_invoice_files(spark, data_dir))
    )
