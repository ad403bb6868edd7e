"""Incrementally update a ledger from a stream of invoice documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, struct

from billsieve.documents.flatten import flat_lines, parse_documents
from billsieve.exports.cleaning import clean_lines
from billsieve.ledger.merge import identify
from billsieve.ledger.star import (
    CUSTOMER,
    ENTITIES,
    INVOICE,
    LINE_FIELDS,
    VENDOR,
    resolve_invoice_keys,
)
from billsieve.ledger.store import LEDGER_SCHEMAS, LEDGER_SORT_KEYS, Ledger
from billsieve.operators.first_rows import first_row_per_key
from billsieve.operators.joins import join_lookup, join_lookups_salted
from billsieve.operators.ordering import number_rows
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.schemas import FLAT_HEADER
from billsieve.sources.table_set import Tables
from billsieve.streaming.documents import VERSION_KEY, VersionStream

_VERSIONED_TABLES = ("invoices", "lines")


def _extract_headers(parsed: DataFrame) -> DataFrame:
    """Return the cleaned header of each version that has lines. ``row_no`` sorts in the same order as the lines."""
    first_item = F.slice(array_compact("invoice.line_items"), 1, 1)
    single_item_docs = parsed.withColumn(
        "invoice", col("invoice").withField("line_items", first_item)
    )
    first_lines = clean_lines(flat_lines(single_item_docs, "modified_at"))
    return first_lines.select(
        struct(*VERSION_KEY).alias("row_no"), *VERSION_KEY, *FLAT_HEADER
    )


class DocumentLedger(VersionStream):
    """Maintains four tables equivalent to a full load of each file's latest version, with stable surrogate keys.

    Each version stores its own invoice header and lines. A newer version of the file supersedes them, even if it is
    unreadable. When files share an invoice number, the lowest file name provides the header; see :meth:`ledger`.
    """

    schemas = (
        VersionStream.schemas
        | LEDGER_SCHEMAS
        | {
            "invoices": f"{LEDGER_SCHEMAS['invoices']}, modified_at timestamp",
            "lines": f"{LEDGER_SCHEMAS['lines']}, file_name string, modified_at timestamp",
        }
    )
    sorted_by = VersionStream.sorted_by | LEDGER_SORT_KEYS

    def prepare(self, batch: DataFrame) -> DataFrame:
        return checkpoint(parse_documents(self._new_versions(batch)))

    def additions(self, prepared: DataFrame) -> Tables:
        lines = clean_lines(flat_lines(prepared, "modified_at")).select(
            *VERSION_KEY, "position", *INVOICE.key, *LINE_FIELDS
        )
        line_items, headers = run_concurrently(
            prepared.sparkSession,
            partial(
                number_rows,
                lines,
                [*VERSION_KEY, "position"],
                "line_item_id",
                self.tables.next_id("lines"),
            ),
            partial(checkpoint, _extract_headers(prepared)),
        )
        vendors, customers, invoices = run_concurrently(
            prepared.sparkSession,
            partial(identify, self.tables, "vendors", headers),
            partial(identify, self.tables, "customers", headers),
            partial(
                identify,
                self.tables,
                "invoices",
                headers.select("row_no", *INVOICE.key),
            ),
        )
        # Only key columns go through the three lookups. The other header fields are shuffled once, to join the ids.
        ids = resolve_invoice_keys(headers, vendors, customers, invoices).select(
            *VERSION_KEY, *[entity.id for entity in ENTITIES]
        )
        new_rows = Ledger(
            VENDOR.stored(vendors.filter("is_new")),
            CUSTOMER.stored(customers.filter("is_new")),
            join_lookup(INVOICE.stored(headers), ids, VERSION_KEY),
            join_lookups_salted(line_items, "line_item_id", INVOICE.ids(invoices)),
        )
        return super().additions(prepared) | new_rows.tables()

    def current(self, name: str) -> DataFrame:
        df = self.tables.read(name)
        return self._of_latest_versions(df) if name in _VERSIONED_TABLES else df

    def ledger(self, without: Sequence[str] = ()) -> Ledger:
        """Return the current rows of all four tables, deduplicated to one header per invoice.

        Deduplication shuffles entire header rows, so list unused columns in ``without`` to drop them first.
        """
        ledger = Ledger(*map(self.current, Ledger._fields))
        return ledger._replace(
            invoices=first_row_per_key(
                ledger.invoices.drop(*without), [INVOICE.id], "file_name"
            )
        )
