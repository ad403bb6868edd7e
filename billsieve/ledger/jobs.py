"""Jobs that build, incrementally load, validate and repair the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.exports.reading import read_loadable
from billsieve.ledger import identity, integrity, merge, star
from billsieve.ledger.store import read_ledger, read_ledger_tables, open_working_copy
from billsieve.operators.joins import join_lookups_salted
from billsieve.session import output_folder
from billsieve.sources.schemas import BANK_FIELDS, INVOICE_TOTALS


def star_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension from the export: the first row per name, with ids in order of appearance."""
    vendors = star.VENDOR.stored(star.VENDOR.numbered(read_loadable(spark, data_dir)))
    return vendors.select("vendor_id", "name", "address", "gstin")


def star_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the export: one row per name and address, with ids in order of appearance."""
    customers = star.CUSTOMER.stored(
        star.CUSTOMER.numbered(read_loadable(spark, data_dir))
    )
    return customers.select(
        "customer_id", "name", "address", "email", "phone", "website"
    )


def star_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per invoice number in the export, using the header, vendor and customer of its first line."""
    header_columns = (
        "invoice_id",
        "file_name",
        "invoice_number",
        "invoice_date",
        "due_date",
        "vendor_id",
        "customer_id",
    )
    invoices = star.build_invoices(read_loadable(spark, data_dir))
    return invoices.select(
        *header_columns, *INVOICE_TOTALS, *BANK_FIELDS, "notes", "terms"
    )


def load_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full ledger load from the export and return the lines with their invoice's file, vendor and customer."""
    ledger = star.load_ledger(
        read_loadable(spark, data_dir), output_folder(spark, out_dir)
    )
    invoices = ledger.invoices.select(
        "invoice_id", "file_name", "vendor_id", "customer_id"
    )
    lines = join_lookups_salted(
        ledger.lines, "line_item_id", (invoices, ["invoice_id"])
    )
    return lines.select("line_item_id", *invoices.columns, *star.LINE_FIELDS)


def merge_lines_into_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the export into the ledger in ``out_dir``, which starts as a working copy of the input ledger."""
    out_dir = output_folder(spark, out_dir)
    return merge.merge_lines(
        read_loadable(spark, data_dir),
        open_working_copy(spark, data_dir, out_dir),
        out_dir,
    )


def repair_ledger_reloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ledger without duplicates from repeated loads and return removal counts per surviving invoice."""
    return integrity.deduplicate_ledger(
        read_ledger(spark, data_dir), output_folder(spark, out_dir)
    )


def ledger_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's referential integrity violations and duplicate keys."""
    return integrity.find_integrity_violations(read_ledger(spark, data_dir))


def vendor_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster export and ledger vendor names that are linked by single-character edits."""
    return identity.cluster_vendor_names(
        read_loadable(spark, data_dir), *read_ledger_tables(spark, data_dir, "vendors")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ledger customers that refer to the same buyer and count the invoices per cluster."""
    return identity.cluster_customers(
        *read_ledger_tables(spark, data_dir, "customers", "invoices")
    )
