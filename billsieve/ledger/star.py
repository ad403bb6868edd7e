"""Build the star schema from flat invoice lines ordered by ``row_no``.

The input may be uncleaned. Key columns are cleaned on every line, but the many header fields are cleaned
after deduplication, on only the first line of each entity.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from billsieve.exports.cleaning import clean_lines
from billsieve.functions.money import null_as_zero
from billsieve.ledger.store import Ledger, open_ledger
from billsieve.operators.first_rows import (
    first_row_per_key,
    first_row_per_key_with_lookup,
)
from billsieve.operators.joins import join_lookups_salted
from billsieve.operators.ordering import number_rows
from billsieve.operators.parallelism import shuffle_partitions
from billsieve.session import run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.schemas import BANK_FIELDS, FLAT_TOTALS, LINE_NUMERIC_FIELDS

LINE_FIELDS = ("description", *LINE_NUMERIC_FIELDS)


@dataclass(frozen=True)
class Entity:
    """An entity extracted from flat lines, defined by its surrogate key, natural key and detail columns."""

    id: str
    key: tuple[str, ...]
    details: tuple[str, ...]
    prefix: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The key columns followed by the detail columns."""
        return *self.key, *self.details

    def within(self, lines: DataFrame) -> Entity:
        """Return a copy of the entity restricted to the detail columns present in ``lines``."""
        return replace(
            self, details=tuple(name for name in self.details if name in lines.columns)
        )

    def first_seen(
        self, lines: DataFrame, lookup: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate by cleaned key, keeping the first line's ``row_no`` and details. Null is a valid key.

        If given, ``lookup`` must be unique by key, and its other columns are joined to the result.
        """
        keyed = clean_lines(lines.selectExpr("row_no", *self.columns), only=self.key)
        if lookup is None:
            return first_row_per_key(keyed, self.key, "row_no")
        return first_row_per_key_with_lookup(keyed, self.key, "row_no", lookup)

    def with_clean_details(self, deduplicated: DataFrame) -> DataFrame:
        """Clean the detail columns, which :meth:`first_seen` leaves unchanged."""
        return clean_lines(deduplicated, only=self.details)

    def numbered(self, lines: DataFrame, tasks: int | None = None) -> DataFrame:
        """Return the cleaned entities in ``lines``, with sequential ids from 1 in order of first appearance."""
        return self.with_clean_details(
            number_rows(self.first_seen(lines), ["row_no"], self.id, tasks=tasks)
        )

    def ids(self, numbered: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
        """Return the lookup table from natural key to id, and its join keys."""
        return numbered.select(*self.key, self.id), self.key

    def stored(self, numbered: DataFrame) -> DataFrame:
        """Rename columns to match the ledger schema by removing the flat table's prefix."""
        prefixed = [name for name in self.columns if name.startswith(self.prefix)]
        return numbered.withColumnsRenamed(
            {name: name.removeprefix(self.prefix) for name in prefixed}
        )

    def with_line_key(self, ledger_df: DataFrame) -> DataFrame:
        """Rename a ledger table's key columns back to their flat table names."""
        return ledger_df.withColumnsRenamed(
            {name.removeprefix(self.prefix): name for name in self.key}
        )


VENDOR = Entity(
    id="vendor_id",
    key=("vendor_name",),
    details=("vendor_address", "vendor_gstin"),
    prefix="vendor_",
)
CUSTOMER = Entity(
    id="customer_id",
    key=("buyer_name", "buyer_address"),
    details=("buyer_email", "buyer_phone", "buyer_website"),
    prefix="buyer_",
)
_INVOICE_HEADER = (
    "file_name",
    "invoice_date",
    "due_date",
    *FLAT_TOTALS,
    *BANK_FIELDS,
    "notes",
    "terms",
)
INVOICE = Entity(
    id="invoice_id",
    key=("invoice_number",),
    details=(*_INVOICE_HEADER, *VENDOR.key, *CUSTOMER.key),
    prefix="totals_",
)
ENTITIES = (VENDOR, CUSTOMER, INVOICE)
ENTITY_TABLES = dict(zip(Ledger._fields, ENTITIES))


def resolve_invoice_keys(
    invoices: DataFrame,
    vendors: DataFrame,
    customers: DataFrame,
    invoice_ids: DataFrame | None = None,
) -> DataFrame:
    """Return invoices in the ledger schema, with the vendor and customer foreign keys of their first line.

    For invoices that have no id yet, pass ``invoice_ids`` to look it up by invoice number.
    """
    party_lookups = VENDOR.ids(vendors), CUSTOMER.ids(customers)
    if invoice_ids is None:
        return INVOICE.stored(join_lookups_salted(invoices, INVOICE.id, *party_lookups))
    return INVOICE.stored(
        join_lookups_salted(
            invoices, "row_no", *party_lookups, INVOICE.ids(invoice_ids)
        )
    )


def build_invoices(lines: DataFrame) -> DataFrame:
    """Build only the invoice table."""
    builders = [partial(entity.numbered, lines) for entity in ENTITIES]
    vendors, customers, invoices = run_concurrently(lines.sparkSession, *builders)
    return resolve_invoice_keys(invoices, vendors, customers)


def build_ledger(lines: DataFrame) -> Ledger:
    """Build all four tables. Lines are grouped into invoices by invoice number, with nulls forming one invoice."""
    # The two large tables are cleaned after id assignment, so they need more tasks than their size in bytes suggests.
    tasks, items = shuffle_partitions(lines.sparkSession), lines.select(
        "row_no", *INVOICE.key, *LINE_FIELDS
    )
    invoices, customers, vendors, items = run_concurrently(
        lines.sparkSession,
        partial(INVOICE.numbered, lines, tasks),
        partial(CUSTOMER.numbered, lines),
        partial(VENDOR.numbered, lines),
        partial(number_rows, items, ["row_no"], "line_item_id", tasks=tasks),
    )
    fact_tables = run_concurrently(
        lines.sparkSession,
        lambda: resolve_invoice_keys(invoices, vendors, customers),
        lambda: join_lookups_salted(
            clean_lines(items), "line_item_id", INVOICE.ids(invoices)
        ),
    )
    return Ledger(VENDOR.stored(vendors), CUSTOMER.stored(customers), *fact_tables)


def load_ledger(lines: DataFrame, out_dir: str) -> Ledger:
    """Overwrite the ledger in ``out_dir`` with ``lines`` in a single commit and return the committed tables."""
    store = open_ledger(lines.sparkSession, out_dir)
    commit_metrics = store.commit(replace=build_ledger(lines).tables())
    write_metrics(lines.sparkSession, out_dir, "ledger_load", **commit_metrics)
    return Ledger.stored_in(store)


def describe_invoices(ledger: Ledger) -> DataFrame:
    """Return each invoice that has lines, with its vendor and customer names, ``line_count`` and ``amount_sum``."""
    line_totals = ledger.lines.groupBy("invoice_id").agg(
        count("*").alias("line_count"),
        null_as_zero(F.sum("amount")).alias("amount_sum"),
    )
    vendors = ledger.vendors.selectExpr("vendor_id", "name AS vendor_name")
    customers = ledger.customers.selectExpr(
        "customer_id", "name AS customer_name", "address AS customer_address"
    )
    joined = join_lookups_salted(
        ledger.invoices,
        "invoice_id",
        (vendors, ["vendor_id"]),
        (customers, ["customer_id"]),
    )
    return joined.join(line_totals, "invoice_id")
