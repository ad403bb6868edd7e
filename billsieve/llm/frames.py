"""Shared DataFrame helpers for word counts, document keys, pass-through columns and materialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from billsieve.session import new_folder
from billsieve.sources.tables import observe_counts, write_table

WORD = r"[^\x20\x09-\x0D]+"
DOC_KEY = ["doc", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table of the corpus from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def doc_key_columns() -> dict[str, Column]:
    """Return the ``DOC_KEY`` column expressions. They are never null and define a total order over documents."""
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)),
        "text_hash": xxhash64("text"),
    }


def project(rows: DataFrame, *kept: str | Column, **aliased: Column) -> DataFrame:
    """Select the ``kept`` columns followed by the ``aliased`` expressions, each named after its keyword."""
    return rows.select(*kept, *[column.alias(name) for name, column in aliased.items()])


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return project(rows, row=struct("*"), **temp_columns)


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_columns`. Each result replaces the input column of the same name, or is appended."""
    input_columns = {
        (name.lower() if name.lower() in results else name): col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *[column.alias(name) for name, column in (input_columns | results).items()]
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a new table in the shared folder, so it is computed only once."""
    return write_table(rows, new_folder(rows.sparkSession), "rows")


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with :func:`stored` and also return the row count observed during the write."""
    rows, observation = observe_counts(rows)
    return stored(rows), observation.get["rows"]
