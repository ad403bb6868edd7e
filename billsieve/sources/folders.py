"""Read folders with one file per scan or document into the same columns as the input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_validate_utf8

from billsieve.functions.strict_json import TEXT, parse_object, record
from billsieve.sources import files
from billsieve.sources.formats import read_json_lines
from billsieve.sources.listing import list_folder
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.tables import read_table, table_path
from billsieve.sources.versions import current_version


def list_scan_folders(
    spark: SparkSession, local_root: str, store_root: str
) -> DataFrame:
    """List the files under the local and object store roots, tagging each with its ``origin``."""
    local_df = list_folder(spark, local_root).withColumn("origin", lit("local"))
    return local_df.unionByName(
        list_folder(spark, store_root).withColumn("origin", lit("store"))
    )


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder non-recursively as ``invoice_files``. Content that isn't valid UTF-8 is null."""
    return list_folder(spark, folder, recursive=False).select(
        col("path").alias("file_name"),
        "modified_at",
        try_validate_utf8(col("bytes").cast("string")).alias("content"),
    )


def read_raw_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON files containing ``raw_text`` and an optional recorded ``reply`` as ``raw_texts``."""
    fields = parse_object("content", record(raw_text=TEXT, reply=TEXT))
    parsed_df = read_document_folder(spark, folder).withColumn("fields", fields)
    return parsed_df.select("file_name", "modified_at", "fields.*")


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve an input's path, trying its table, then a job's JSON Lines output, then a folder of individual files."""
    default_path = table_path(spark, data_dir, name)
    candidates = (
        default_path,
        current_version(spark, f"{data_dir}/{name}.json"),
        f"{data_dir}/{name}",
    )
    return next(
        (path for path in candidates if path and files.exists(spark, path)),
        default_path,
    )


def _read_input(
    spark: SparkSession, data_dir: str, name: str, read_folder: Callable[..., DataFrame]
) -> DataFrame:
    path = input_path(spark, data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"{data_dir} has no {name}, neither as a table nor as a folder"
        )
    if path == table_path(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return (
        read_folder(spark, path)
        if path == f"{data_dir}/{name}"
        else read_json_lines(spark, path, SCHEMAS[name])
    )


def read_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``invoice_files`` from ``data_dir``; see :func:`input_path` for the lookup order."""
    return _read_input(spark, data_dir, "invoice_files", read_document_folder)


def read_raw_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_texts`` from ``data_dir``; see :func:`input_path` for the lookup order."""
    return _read_input(spark, data_dir, "raw_texts", read_raw_text_folder)
