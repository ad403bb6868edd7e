"""Jobs that process a raw flat export (``flat_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.exports import cleaning, importing, quality, rescans
from billsieve.exports.reading import read_raw_lines
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.session import output_folder
from billsieve.sources import files
from billsieve.sources.formats import read_csv, write_csv
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.tables import read_with_inferred_schema, read_table


def clean_flat_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export (or the flattened documents, if absent) with normalised text and parsed amounts and dates."""
    lines = ensure_parallelism(read_raw_lines(spark, data_dir))
    return cleaning.save_clean_lines(lines, output_folder(spark, out_dir))


def flat_lines_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the export as standard CSV files and return the rows read back from them."""
    lines = ensure_parallelism(read_table(spark, data_dir, "flat_lines"))
    path = f"{output_folder(spark, out_dir)}/flat_lines.csv"
    write_csv(lines, path)
    return read_csv(spark, path, SCHEMAS["flat_lines"])


def import_csv_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    flat_lines: str | None = None,
    training_lines: str | None = None,
    scored_lines: str | None = None,
) -> DataFrame:
    """Import CSV exports as input tables, quarantining invalid records; return control totals per column.

    Each table is read from the file or folder given for it, falling back to ``<data_dir>/<table>.csv`` if that exists.
    """
    explicit_paths = dict(
        zip(importing.IMPORTABLE_TABLES, (flat_lines, training_lines, scored_lines))
    )
    candidate_paths = {
        name: path or f"{data_dir}/{name}.csv" for name, path in explicit_paths.items()
    }
    export_paths = {
        name: path
        for name, path in candidate_paths.items()
        if explicit_paths[name] or files.exists(spark, path)
    }
    if not export_paths:
        raise FileNotFoundError(
            f"There is no CSV export at any of {', '.join(candidate_paths.values())}"
        )
    return importing.import_tables(spark, export_paths, output_folder(spark, out_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of each expected column before and after cleaning."""
    return quality.count_missing_values(
        ensure_parallelism(read_with_inferred_schema(spark, data_dir, "flat_lines"))
    )


def lossy_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amounts that cleaning would parse incorrectly or convert to null."""
    return quality.find_lossy_cells(read_table(spark, data_dir, "flat_lines"))


def duplicate_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoice numbers that appear in more than one file."""
    return quality.find_duplicate_invoice_numbers(
        read_table(spark, data_dir, "flat_lines")
    )


def rescanned_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate invoice files by vendor, buyer and line items, ignoring invoice numbers."""
    return rescans.find_rescan_groups(read_table(spark, data_dir, "flat_lines"))


def approx_star_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of files, invoices, vendors and customers in the export."""
    return quality.estimate_distinct_counts(read_table(spark, data_dir, "flat_lines"))
