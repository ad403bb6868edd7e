"""Import user-supplied CSV exports as typed input tables, with control totals for reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from billsieve.functions.money import null_as_zero
from billsieve.operators.ordering import number_rows
from billsieve.session import new_folder, run_concurrently
from billsieve.sources.csv_files import read_records
from billsieve.sources.files import write_metrics
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.tables import observe_counts, write_table

log = logging.getLogger(__name__)

IMPORTABLE_TABLES = ("flat_lines", "training_lines", "scored_lines")


def import_tables(
    spark: SparkSession, export_paths: Mapping[str, str], out_dir: str
) -> DataFrame:
    """Import each table from its CSV file or folder; return the control totals of all their columns."""
    totals = run_concurrently(
        spark,
        *[
            partial(import_table, spark, path, name, out_dir)
            for name, path in export_paths.items()
        ],
    )
    return reduce(lambda acc, df: acc.union(df), totals)


def import_table(spark: SparkSession, path: str, name: str, out_dir: str) -> DataFrame:
    """Import a CSV export into the table ``name`` and return its control totals.

    Invalid records are quarantined in ``<name>_rejects`` with their source file. Flat lines without a ``row_no``
    are numbered by file name and record order, starting after the highest existing ``row_no``.
    """
    metrics = {
        "rejected": count("problem"),
        "absent": collect_set(when(isnull("problem"), col("absent"))),
    }
    if name == "flat_lines":
        metrics |= {
            "numbered": count("row.row_no"),
            "highest": null_as_zero(F.max("row.row_no")),
        }
    records, observation = observe_counts(
        read_records(spark, path, SCHEMAS[name]), **metrics
    )
    records = write_table(records, new_folder(spark), "records")
    rejected_count = observation.get["rejected"]
    accepted_count = observation.get["rows"] - observation.get["rejected"]
    missing_columns = sorted(
        {
            column
            for columns in observation.get["absent"]
            if columns
            for column in columns.split(", ")
        }
    )
    if missing_columns:
        log.warning(
            "Files in %s lack expected columns: %s", path, ", ".join(missing_columns)
        )

    valid_records = records.filter(isnull("problem"))
    rows = valid_records.select("row.*")
    if observation.get.get("numbered", accepted_count) < accepted_count:
        numbered = number_rows(
            valid_records.filter(isnull("row.row_no")),
            ["file", "position"],
            "n",
            observation.get["highest"] + 1,
        )
        rows = rows.dropna(subset="row_no").union(
            numbered.select("n", "row.*").drop("row_no")
        )
    rejected_records = records.filter(isnotnull("problem")).select(
        "file", "problem", "record"
    )
    table, _ = run_concurrently(
        spark,
        partial(write_table, rows, out_dir, name),
        partial(write_table, rejected_records, out_dir, f"{name}_rejects"),
    )
    write_metrics(
        spark,
        out_dir,
        f"{name}_import",
        accepted=accepted_count,
        rejected=rejected_count,
        absent_columns=missing_columns,
    )
    return control_totals(table, name, rejected_count)


def control_totals(table: DataFrame, name: str, rejected_count: int) -> DataFrame:
    """Compute per-column control totals in a single pass.

    ``filled`` is the non-null count. String columns also get their total length (``characters``), and other
    columns their sum (``number_sum``).
    """
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("accepted"),
            lit(rejected_count).cast("bigint").alias("rejected"),
            count(column).alias("filled"),
            (null_as_zero(F.sum(length(column))) if dtype == "string" else lit(None))
            .cast("bigint")
            .alias("characters"),
            (
                lit(None)
                if dtype == "string"
                else null_as_zero(F.sum(col(column).cast("double")))
            )
            .cast("double")
            .alias("number_sum"),
        )
        for column, dtype in table.dtypes
    ]
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))
