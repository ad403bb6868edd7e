"""Read external CSV files with any column order, LF or CRLF line endings, and an optional byte-order mark.

Spark's CSV reader assumes one header and line ending for all files and rewrites line breaks inside values, so each
file is instead streamed through Arrow's reader in one task. Arrow only tokenizes; Spark casts and validates values.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from billsieve.functions.money import is_decimal
from billsieve.sources import files
from billsieve.sources.listing import resolve_file_system, list_folder
from billsieve.sources.versions import resolve

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EXPORT_NAME = r"(?i)\.(?:csv|txt)(?:\.gz)?\z"
# A record over this limit fails the job; it is never truncated or skipped.
_MAX_RECORD_BYTES = 32 << 20


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a UTF-8 CSV file with a header, or all '.csv' and '.txt' files in a folder, as one row per record.

    ``row`` holds the columns of ``schema``, matched by name. Extra columns are ignored and empty cells are null.
    Columns missing from the ``file`` are null and listed in ``absent``. ``position`` orders the rows within a file.
    For a malformed record (no known column, wrong field count or a type mismatch), ``row`` is null, ``problem``
    holds the error and ``record`` holds the record's text.
    """
    location = files.qualify_path(spark, resolve(spark, path))
    fields = StructType.fromDDL(schema).fields
    if not files.exists(spark, location):
        raise FileNotFoundError(f"There is no CSV file or folder at {path}")
    if files.is_folder(spark, location):
        files_df = list_folder(spark, location).where(
            col("path").rlike(_EXPORT_NAME) & (col("size_bytes") > 0)
        )
    else:
        location, _, name = location.rpartition("/")
        files_df = spark.range(0, 1, 1, 1).select(lit(name).alias("path"))
    arrow_schema = _build_arrow_schema([field.name for field in fields])
    records_df = files_df.select("path").mapInArrow(
        partial(_parse_files, location, arrow_schema), from_arrow_schema(arrow_schema)
    )

    cells = {field.name: col("cells")[field.name].cast("string") for field in fields}
    records_df = records_df.withColumn(
        "row", struct(*[_cast_cell(cells[field.name], field) for field in fields])
    )
    cast_errors = [
        when(cell.isNotNull() & col("row")[name].isNull(), f"bad {name}")
        for name, cell in cells.items()
    ]
    all_columns_missing = col("absent") == ", ".join(cells)
    structure_error = when(all_columns_missing, "no known column").when(
        isnotnull("misfit"), "wrong number of fields"
    )
    first_error = coalesce(structure_error, *cast_errors)
    raw_json = to_json(
        struct(*[make_valid_utf8(cell).alias(name) for name, cell in cells.items()])
    )
    return records_df.withColumn("problem", first_error).select(
        "file",
        "position",
        "absent",
        "problem",
        when(isnull("problem"), col("row")).alias("row"),
        when(isnotnull("problem"), coalesce("misfit", raw_json)).alias("record"),
    )


def read_records_strict(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return the parsed rows from :func:`read_records`, failing the job on any malformed record."""
    error_expr = raise_error(format_string("%s in %s: %s", "problem", "file", "record"))
    row = when(isnull("problem"), col("row")).otherwise(error_expr)
    return read_records(spark, path, schema).select(row.alias("row")).select("row.*")


def _cast_cell(cell: Column, field: StructField) -> Column:
    text = try_validate_utf8(cell)
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    # Some tools write integers as '7.0' when the column contains nulls.
    number = regexp_replace(trim(text), r"(?<=[0-9])\.0*+\z", "").try_cast(
        field.dataType
    )
    return when(is_decimal(trim(text)), number).alias(field.name)


def _build_arrow_schema(column_names: list[str]) -> pa.Schema:
    cells_type = pa.struct(dict.fromkeys(column_names, pa.binary()))
    string_fields = {"file": pa.string(), "absent": pa.string(), "misfit": pa.string()}
    return pa.schema({**string_fields, "position": pa.int64(), "cells": cells_type})


def _parse_files(
    root: str, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(root)
    for name in (name for batch in batches for name in batch["path"].to_pylist()):
        try:
            yield from _parse_file(
                partial(file_system.open_input_stream, f"{base_path}/{name}"),
                name,
                layout,
            )
        except pa.ArrowInvalid as error:
            raise OSError(f"{root}/{name} can't be read as CSV: {error}") from error


def _parse_file(
    open_file: partial, name: str, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    expected_columns = layout.field("cells").type.names
    invalid_rows = []
    position = 0

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        invalid_rows.append(row.text)
        return "skip"

    def build_batch(num_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        columns |= {
            "file": pa.repeat(name, num_rows),
            "absent": pa.repeat(missing_columns, num_rows),
        }
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in layout
            ],
            layout,
        )

    def flush_invalid_rows() -> pa.RecordBatch:
        texts = pa.array(
            [invalid_rows.pop() for _ in range(len(invalid_rows))], pa.string()
        )
        return build_batch(len(texts), misfit=texts)

    read_options = csv.ReadOptions(block_size=_MAX_RECORD_BYTES, use_threads=False)
    parse_options = partial(csv.ParseOptions, newlines_in_values=True)
    with open_file() as stream:
        header = csv.open_csv(
            stream, read_options, parse_options(invalid_row_handler=lambda _: "skip")
        ).schema.names
    missing_columns = ", ".join(
        column for column in expected_columns if column not in header
    )
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(expected_columns, pa.binary()),
        include_columns=expected_columns,
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
    )
    with open_file() as stream:
        for batch in csv.open_csv(
            stream,
            read_options,
            parse_options(invalid_row_handler=handle_invalid_row),
            convert_options,
        ):
            positions = pa.array(
                range(position, position := position + len(batch)), pa.int64()
            )
            yield build_batch(
                len(batch), position=positions, cells=batch.to_struct_array()
            )
            yield flush_invalid_rows()
    yield flush_invalid_rows()
