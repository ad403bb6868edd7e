"""Read source tables, document folders and job outputs as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.exports.reading import read_loadable
from billsieve.ledger.store import read_ledger_tables
from billsieve.sources import files
from billsieve.sources.folders import read_invoice_files, read_raw_texts
from billsieve.sources.tables import (
    read_table,
    stream_files,
    stream_table,
    source_table_path,
    table_path,
)

# The batch reader and unique key columns for each input.
_INPUTS = {
    "invoice_files": (read_invoice_files, ["file_name", "modified_at"]),
    "raw_texts": (read_raw_texts, ["file_name"]),
    "flat_lines": (read_loadable, ["row_no"]),
    "ledger_lines": (
        lambda spark, folder: read_ledger_tables(spark, folder, "lines")[0],
        ["line_item_id"],
    ),
    "lookup_requests": (
        lambda spark, folder: read_table(spark, folder, "lookup_requests"),
        ["request_id"],
    ),
}


def stream_input(
    spark: SparkSession, data_dir: str, name: str, staging_dir: str
) -> DataFrame:
    """Read the input ``name`` as a stream, raising an error if it is missing.

    A source Parquet table is streamed directly. Document folders and job outputs can't be, because their files may be
    rewritten, hidden or superseded by a new version. Their new rows are appended to the Parquet folder
    ``staging_dir``, which is streamed instead. Call this again to stage new rows for a running stream.
    """
    source_path = source_table_path(data_dir, name)
    if table_path(spark, data_dir, name) == source_path and files.exists(
        spark, source_path
    ):
        return stream_table(spark, data_dir, name)
    reader, keys = _INPUTS[name]
    df = reader(spark, data_dir)
    if files.exists(spark, staging_dir):
        new_rows = df.join(
            spark.read.schema(df.schema).parquet(staging_dir), keys, "left_anti"
        )
        if not new_rows.isEmpty():
            new_rows.write.parquet(staging_dir, mode="append")
    else:
        df.write.parquet(staging_dir)
    return stream_files(spark, staging_dir, df.schema)
