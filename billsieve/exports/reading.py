"""Read flat lines from a data folder, using whichever pipeline stage's output is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.exports.cleaning import clean_lines
from billsieve.operators.ordering import number_rows
from billsieve.sources.tables import has_table, read_with_inferred_schema, read_table


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``flat_lines`` with an inferred schema, falling back to the flattened documents in ``flat_items``."""
    if not has_table(spark, folder, "flat_lines") and has_table(
        spark, folder, "flat_items"
    ):
        return _with_row_numbers(read_with_inferred_schema(spark, folder, "flat_items"))
    return read_with_inferred_schema(spark, folder, "flat_lines")


def read_loadable(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines for a ledger load from ``flat_lines``, falling back to ``clean_lines``, then cleaned ``flat_items``."""
    if has_table(spark, folder, "flat_lines"):
        return read_table(spark, folder, "flat_lines")
    if has_table(spark, folder, "clean_lines"):
        return _with_row_numbers(
            read_with_inferred_schema(spark, folder, "clean_lines")
        )
    return clean_lines(read_raw_lines(spark, folder))


def _with_row_numbers(lines: DataFrame) -> DataFrame:
    """Add ``row_no``, ordered by file name and position, if it is missing (as in flattened documents)."""
    return (
        lines
        if "row_no" in lines.columns
        else number_rows(lines, ["file_name", "position"], "row_no")
    )
