"""Streams over flat export rows, which may arrive out of ``row_no`` order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from billsieve.exports.cleaning import clean_lines
from billsieve.ledger.merge import identify
from billsieve.ledger.star import (
    CUSTOMER,
    ENTITY_TABLES,
    INVOICE,
    LINE_FIELDS,
    VENDOR,
    resolve_invoice_keys,
)
from billsieve.ledger.store import LEDGER_SCHEMAS, LEDGER_SORT_KEYS, Ledger
from billsieve.operators.first_rows import first_row_per_key, last_row_per_key
from billsieve.operators.joins import join_lookups_salted, prefilter
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.table_set import Tables
from billsieve.streaming.base import TableStream


class StarSchemaLoader(TableStream):
    """Loads rows into the four ledger tables. Surrogate keys never change once assigned.

    An entity's attributes come from its lowest ``row_no``, so a late row can update them. A line's id is
    its ``row_no``.
    """

    schemas = LEDGER_SCHEMAS | {
        name: f"{LEDGER_SCHEMAS[name]}, row_no bigint" for name in ENTITY_TABLES
    }
    sorted_by = LEDGER_SORT_KEYS

    def additions(self, prepared: DataFrame) -> Tables:
        min_stored_row = F.min("row_no").alias("stored_row")
        identify_tasks = [
            partial(identify, self.tables, name, prepared, min_stored_row)
            for name in ENTITY_TABLES
        ]
        vendors, customers, invoices = run_concurrently(
            prepared.sparkSession, *identify_tasks
        )
        line_items = clean_lines(
            prepared.selectExpr("row_no AS line_item_id", *INVOICE.key, *LINE_FIELDS)
        )
        needs_upsert = col("is_new") | (col("row_no") < col("stored_row"))
        return Ledger(
            VENDOR.stored(vendors.filter(needs_upsert)),
            CUSTOMER.stored(customers.filter(needs_upsert)),
            resolve_invoice_keys(invoices.filter(needs_upsert), vendors, customers),
            join_lookups_salted(line_items, "line_item_id", INVOICE.ids(invoices)),
        ).tables()

    def current(self, name: str) -> DataFrame:
        df = self.tables.read(name)
        return (
            first_row_per_key(df, [ENTITY_TABLES[name].id], "row_no")
            if name in ENTITY_TABLES
            else df
        )

    def ledger(self) -> Ledger:
        """Return the current rows of all four tables."""
        return Ledger(*map(self.current, Ledger._fields))


class DuplicateAlerts(TableStream):
    """Maintains ``alerts`` for files whose invoice number already exists in the ledger or in an earlier file.

    A late row may be the first occurrence of its invoice number. Its file's alert is then retracted with a
    tombstone (a revision with a null ``source``), and the alerts for other files with that number are updated.
    """

    _PAIR = ("invoice_number", "file_name")
    schemas = {
        "sightings": "invoice_number string, file_name string, first_row bigint",
        "alerts": "invoice_number string, file_name string, source string, first_file string, revision bigint",
    }
    sorted_by = dict.fromkeys(schemas, "invoice_number")

    def __init__(self, spark: SparkSession, folder: str, ledger_invoices: DataFrame):
        super().__init__(spark, folder)
        self._ledger_invoices = ledger_invoices

    def prepare(self, batch: DataFrame) -> DataFrame:
        with_invoice_number = batch.filter(col("invoice_number") != "")
        return checkpoint(
            with_invoice_number.groupBy(*self._PAIR).agg(
                F.min("row_no").alias("first_row")
            )
        )

    def additions(self, prepared: DataFrame) -> Tables:
        filter_to_batch_keys = prefilter(prepared.select("invoice_number"))
        occurrences = filter_to_batch_keys(self.tables.read("sightings")).unionByName(
            prepared
        )
        ledger_df = self._ledger_invoices.select(
            "invoice_number", lit("ledger"), "invoice_id", "file_name"
        )
        incoming_df = occurrences.select(
            "invoice_number", lit("stream"), "first_row", "file_name"
        )
        candidates = (
            filter_to_batch_keys(ledger_df)
            .union(incoming_df)
            .toDF("invoice_number", "source", "place", "first_file")
        )
        # 'ledger' sorts before 'stream', so an invoice already in the ledger always takes precedence.
        first_occurrences = first_row_per_key(
            candidates, ["invoice_number"], struct("source", "place")
        )

        is_duplicate = (col("source") == "ledger") | (
            col("first_file") != col("file_name")
        )
        alert = when(is_duplicate, struct("source", "first_file"))
        active_alerts = self._standing(filter_to_batch_keys(self.tables.read("alerts")))
        alert_updates = (
            join_lookups_salted(
                occurrences, "first_row", (first_occurrences, ["invoice_number"])
            )
            .select(*self._PAIR, alert.alias("alert"))
            .distinct()
            .join(
                active_alerts.select(*self._PAIR, alert.alias("raised")),
                list(self._PAIR),
                "left",
            )
            .filter(~col("alert").eqNullSafe(col("raised")))
            .select(
                *self._PAIR, "alert.*", lit(self.tables.batch_id + 1).alias("revision")
            )
        )
        return {"sightings": prepared, "alerts": alert_updates}

    def current(self, name: str) -> DataFrame:
        df = self.tables.read(name)
        return (
            self._standing(df)
            if name == "alerts"
            else first_row_per_key(df, self._PAIR, "first_row")
        )

    def _standing(self, alerts: DataFrame) -> DataFrame:
        return last_row_per_key(alerts, self._PAIR, "revision").filter(
            isnotnull("source")
        )
