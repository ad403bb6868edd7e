"""Integrity checks and deduplication for ledgers affected by repeated or interrupted loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from billsieve.functions.money import null_as_zero
from billsieve.ledger.store import Ledger, open_ledger
from billsieve.operators.joins import join_lookups_salted
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.files import write_metrics

VENDOR_KEY = ("name",)
CUSTOMER_KEY = ("name", "address")
RELOAD_KEY = ("file_name", "invoice_number")


def later_copies(rows: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Map each duplicate row's id to ``first_id``, the lowest id for its key. That first row is excluded."""
    key_stats = rows.groupBy(*key).agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("holders")
    )
    duplicates = join_lookups_salted(
        rows, id_column, (key_stats.filter(col("holders") > 1), key), how="inner"
    )
    return duplicates.filter(col(id_column) > col("first_id")).select(
        id_column, "first_id"
    )


def _find_unmatched_rows(
    rows: DataFrame, id_column: str, partners: DataFrame
) -> DataFrame:
    """Return the ids of rows with no match in ``partners``, whose only column is the join key."""
    return join_lookups_salted(
        rows, id_column, (partners, partners.columns), how="left_anti"
    ).select(id_column)


def find_integrity_violations(ledger: Ledger) -> DataFrame:
    """Find referential integrity violations and duplicate keys, one row per ``problem`` and ``row_id``."""
    vendors, customers, invoices, lines = ledger
    checks = {
        "line_without_invoice": partial(
            _find_unmatched_rows, lines, "line_item_id", invoices.select("invoice_id")
        ),
        "invoice_without_vendor": partial(
            _find_unmatched_rows, invoices, "invoice_id", vendors.select("vendor_id")
        ),
        "invoice_without_customer": partial(
            _find_unmatched_rows,
            invoices,
            "invoice_id",
            customers.select("customer_id"),
        ),
        "invoice_without_lines": partial(
            _find_unmatched_rows,
            invoices,
            "invoice_id",
            lines.select("invoice_id").distinct(),
        ),
        "repeated_vendor": partial(later_copies, vendors, VENDOR_KEY, "vendor_id"),
        "repeated_customer": partial(
            later_copies, customers, CUSTOMER_KEY, "customer_id"
        ),
        "repeated_invoice": partial(
            later_copies, invoices, ["invoice_number"], "invoice_id"
        ),
    }
    violations = [
        df.withColumnRenamed(df.columns[0], "row_id").select(
            lit(problem).alias("problem"), "*"
        )
        for problem, df in zip(
            checks, run_concurrently(lines.sparkSession, *checks.values())
        )
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), violations
    )


def _remap_foreign_keys(
    invoices: DataFrame, **duplicates_by_fk: DataFrame
) -> DataFrame:
    """Remap invoice foreign keys that reference a duplicate row to the surviving row's id."""
    id_mappings = [
        (duplicates.toDF(fk, f"first_{fk}"), [fk])
        for fk, duplicates in duplicates_by_fk.items()
    ]
    remapped_keys = {fk: coalesce(f"first_{fk}", fk) for fk in duplicates_by_fk}
    return join_lookups_salted(invoices, "invoice_id", *id_mappings).withColumns(
        remapped_keys
    )


def deduplicate_ledger(ledger: Ledger, out_dir: str) -> DataFrame:
    """Write a deduplicated ledger to ``out_dir`` and return the surviving invoices with their removal counts.

    The row with the lowest id in each duplicate group is retained. Invoices are remapped to the surviving
    vendors and customers, and invoice deletions cascade to their line items.
    """
    spark = ledger.lines.sparkSession
    duplicate_vendors, duplicate_customers, duplicate_invoices, line_counts = (
        run_concurrently(
            spark,
            lambda: checkpoint(later_copies(ledger.vendors, VENDOR_KEY, "vendor_id")),
            lambda: checkpoint(
                later_copies(ledger.customers, CUSTOMER_KEY, "customer_id")
            ),
            lambda: checkpoint(later_copies(ledger.invoices, RELOAD_KEY, "invoice_id")),
            lambda: checkpoint(
                ledger.lines.groupBy("invoice_id").agg(F.count("*").alias("line_count"))
            ),
        )
    )
    invoices = _remap_foreign_keys(
        ledger.invoices, vendor_id=duplicate_vendors, customer_id=duplicate_customers
    )
    deduplicated = Ledger(
        ledger.vendors.join(duplicate_vendors, "vendor_id", "left_anti"),
        ledger.customers.join(duplicate_customers, "customer_id", "left_anti"),
        invoices.join(duplicate_invoices, "invoice_id", "left_anti"),
        join_lookups_salted(
            ledger.lines,
            "line_item_id",
            (duplicate_invoices, ["invoice_id"]),
            how="left_anti",
        ),
    )

    store = open_ledger(spark, out_dir)
    commit = partial(store.commit, replace=deduplicated.tables())
    output_counts, *input_counts = run_concurrently(
        spark, commit, *[table.count for table in ledger]
    )
    write_metrics(
        spark,
        out_dir,
        "ledger_repair",
        **{
            name: count - output_counts[name]
            for name, count in zip(Ledger._fields, input_counts)
        },
    )

    removal_counts = (
        duplicate_invoices.join(line_counts, "invoice_id", "left")
        .groupBy(col("first_id").alias("invoice_id"))
        .agg(
            F.count("*").alias("copies_removed"),
            F.sum("line_count").alias("lines_removed"),
        )
    )
    surviving_invoices = (
        store.read("invoices")
        .join(line_counts, "invoice_id", "left")
        .join(removal_counts, "invoice_id", "left")
    )
    count_columns = [
        null_as_zero(name).alias(name)
        for name in ("line_count", "copies_removed", "lines_removed")
    ]
    return surviving_invoices.select(
        "invoice_id", *RELOAD_KEY, "vendor_id", "customer_id", *count_columns
    )
