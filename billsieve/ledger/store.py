"""Read and store the four ledger tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.table_set import Tables, TableSet
from billsieve.sources.tables import read_table, table_path

LEDGER_SCHEMAS = {
    name: SCHEMAS[f"ledger_{name}"]
    for name in ("vendors", "customers", "invoices", "lines")
}
LEDGER_SORT_KEYS = {
    "vendors": "name",
    "customers": "name",
    "invoices": "invoice_number",
}


class Ledger(NamedTuple):
    """The four tables of the star schema."""

    vendors: DataFrame
    customers: DataFrame
    invoices: DataFrame
    lines: DataFrame

    @classmethod
    def stored_in(cls, store: TableSet) -> Ledger:
        """Read the latest committed tables from ``store``."""
        return cls(*map(store.read, cls._fields))

    def tables(self) -> Tables:
        """Return the tables keyed by name."""
        return self._asdict()


def open_ledger(spark: SparkSession, folder: str) -> TableSet:
    """Open the ledger in ``<folder>/ledger``. Its tables are empty until the first load."""
    return TableSet(spark, f"{folder}/ledger", LEDGER_SCHEMAS)


def read_ledger_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    """Read the named tables from the ledger in ``folder``, or from the ``ledger_*`` input tables if it has none."""
    store = open_ledger(spark, folder)
    return [
        (
            read_table(spark, folder, f"ledger_{name}")
            if store.is_new
            else store.read(name)
        )
        for name in names
    ]


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Read all four tables; see :func:`read_ledger_tables`."""
    return Ledger(*read_ledger_tables(spark, folder, *Ledger._fields))


def open_working_copy(spark: SparkSession, data_dir: str, out_dir: str) -> TableSet:
    """Open the ledger in ``out_dir``. It starts as a shallow clone of the one in ``data_dir``, sharing its files."""
    store = open_ledger(spark, out_dir)
    if store.is_new:
        source = open_ledger(spark, data_dir)
        input_paths = {
            name: [table_path(spark, data_dir, f"ledger_{name}")]
            for name in Ledger._fields
        }
        store.start_from(input_paths if source.is_new else source.folders)
    return store
