"""Idempotent, insert-only merge of an export into an existing ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from billsieve.exports.cleaning import clean_lines
from billsieve.ledger.star import (
    CUSTOMER,
    ENTITIES,
    ENTITY_TABLES,
    INVOICE,
    LINE_FIELDS,
    VENDOR,
    resolve_invoice_keys,
)
from billsieve.ledger.store import Ledger
from billsieve.operators.joins import join_lookups_salted, prefilter
from billsieve.operators.ordering import number_rows
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.table_set import TableSet
from billsieve.sources.tables import write_table

_KEYS = tuple(name for entity in ENTITIES for name in entity.key)
_IDS = tuple(entity.id for entity in ENTITIES)


def identify(
    store: TableSet, name: str, lines: DataFrame, *of_stored: Column
) -> DataFrame:
    """Extract the entities for table ``name`` from ``lines``, with their surrogate ids and an ``is_new`` flag.

    An existing key gets its lowest stored id and the ``of_stored`` aggregates over its stored rows. New keys get the
    next ids in order of first appearance; they sort first, so a single numbering pass covers all rows. Attribute
    columns are carried through the sort, so ``lines`` should include only those the caller needs.
    """
    entity = ENTITY_TABLES[name].within(lines)
    stored = entity.with_line_key(store.read(name))
    if store.folders[name]:
        stored = prefilter(clean_lines(lines.select(*entity.key)))(stored)
    existing_keys = stored.groupBy(*entity.key).agg(
        F.min(entity.id).alias("stored_id"), *of_stored
    )
    incoming = entity.first_seen(lines, existing_keys).withColumn(
        "is_new", isnull("stored_id")
    )
    numbered = number_rows(
        incoming, [desc("is_new"), "row_no"], entity.id, store.next_id(name)
    )
    resolved = numbered.withColumn(entity.id, coalesce("stored_id", entity.id)).drop(
        "stored_id"
    )
    return entity.with_clean_details(resolved)


def _with_headers(resolved_invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the header fields from each invoice's first line and convert the result to the ledger schema."""
    headers = lines.drop(*VENDOR.key, *CUSTOMER.key)
    entity = INVOICE.within(headers)
    first_lines = entity.first_seen(
        headers, resolved_invoices.select(*INVOICE.key, *_IDS)
    ).filter(isnotnull(INVOICE.id))
    return entity.stored(entity.with_clean_details(first_lines))


def merge_lines(
    lines: DataFrame, store: TableSet, out_dir: str, *extra_columns: str
) -> DataFrame:
    """Insert the new vendors, customers and invoices from ``lines`` into ``store`` in a single commit.

    Lines of existing invoices are marked 'skipped' and written to ``skipped_lines``, making the merge
    idempotent. Returns each row's ``action``, ids and the line fields listed in ``extra_columns``.

    Resolving ids takes several shuffles, so it runs on key columns. Header and line fields are joined back at the end.
    """
    spark = lines.sparkSession
    # ``_line`` uniquely identifies each line even if ``row_no`` has duplicates. The checkpoint keeps it stable.
    line_items = clean_lines(lines.select("row_no", *_KEYS, *LINE_FIELDS), only=_KEYS)
    line_items = checkpoint(
        line_items.withColumn("_line", monotonically_increasing_id())
    )
    vendors, customers, invoices, first_line_id = run_concurrently(
        spark,
        partial(identify, store, "vendors", lines),
        partial(identify, store, "customers", lines),
        partial(identify, store, "invoices", line_items),
        partial(store.next_id, "lines"),
    )
    invoice_lookup = invoices.select(*INVOICE.key, INVOICE.id, "is_new"), INVOICE.key

    def assign_line_ids() -> DataFrame:
        # Each join replaces a natural key with its id, so join on the widest key first to reduce shuffle size.
        joined = join_lookups_salted(
            line_items,
            "row_no",
            CUSTOMER.ids(customers),
            VENDOR.ids(vendors),
            invoice_lookup,
        )
        projected = joined.select("_line", "row_no", "is_new", *_IDS, *extra_columns)
        return number_rows(
            projected,
            [desc("is_new"), "row_no", "_line"],
            "line_item_id",
            first_line_id,
        )

    def write_skipped_lines() -> None:
        existing_invoices = invoices.filter(~col("is_new"))
        candidates = prefilter(existing_invoices.select(*INVOICE.key))(
            clean_lines(lines, only=INVOICE.key)
        )
        write_table(
            join_lookups_salted(
                candidates, "row_no", INVOICE.ids(existing_invoices), how="inner"
            ),
            out_dir,
            "skipped_lines",
        )

    numbered_lines, _ = run_concurrently(spark, assign_line_ids, write_skipped_lines)
    line_ids = numbered_lines.filter("is_new").select(
        "_line", "line_item_id", INVOICE.id
    )
    new_records = Ledger(
        VENDOR.stored(vendors.filter("is_new")),
        CUSTOMER.stored(customers.filter("is_new")),
        _with_headers(
            resolve_invoice_keys(invoices.filter("is_new"), vendors, customers), lines
        ),
        clean_lines(line_ids.join(line_items.select("_line", *LINE_FIELDS), "_line")),
    )
    insert_counts = store.commit(append=new_records.tables())
    write_metrics(spark, out_dir, "ledger_merge", **insert_counts)
    return numbered_lines.select(
        "row_no",
        when(col("is_new"), "inserted").otherwise("skipped").alias("action"),
        *_IDS,
        when(col("is_new"), col("line_item_id")).alias("line_item_id"),
        *extra_columns,
    )
