"""Read and write the Parquet tables in a data folder.

A table ``name`` is either a source table, stored as the file or folder ``<folder>/<name>.parquet``, or a job
output, versioned under ``<folder>/<name>``. This lets one job's output folder serve as the next job's input.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from billsieve.sources import files
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.versions import current_version, new_version

# By default a file stream skips files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "1000000d"


def source_table_path(folder: str, name: str) -> str:
    """Return the path of a source table, i.e. one not written by a job."""
    return f"{folder}/{name}.parquet"


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table's current version, falling back to its source path."""
    return current_version(spark, f"{folder}/{name}") or source_table_path(folder, name)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists as a source table or a job output."""
    return files.exists(spark, table_path(spark, folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, folder, name))


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must detect missing columns."""
    path = table_path(spark, folder, name)
    try:
        return spark.read.parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        raise OSError(f"The table {name} can't be read from {path}") from error


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, regardless of their age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a source table with its declared schema."""
    if not files.exists(spark, source_table_path(folder, name)):
        raise FileNotFoundError(
            f"There is no table at {source_table_path(folder, name)}"
        )
    # A file stream can't be given a single file, but it accepts a glob that matches one.
    return stream_files(
        spark, source_table_path(folder, f"{{{name}}}"), SCHEMAS[name], files_per_batch
    )


def write_table(
    rows: DataFrame, folder: str, name: str, apart_by: str | None = None
) -> DataFrame:
    """Write a new version of a table, superseding any earlier one, and read it back from storage.

    ``apart_by`` is the column to partition the output by.
    """
    with new_version(rows.sparkSession, f"{folder}/{name}") as path:
        rows.write.parquet(path, partitionBy=apart_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(rows.columns) if apart_by else written_df


def cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    fields = StructType.fromDDL(schema).fields
    return rows.selectExpr(
        *[f"CAST({field.name} AS {field.dataType.simpleString()})" for field in fields]
    )


def observe_counts(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and ``metrics`` during the write, without an extra pass."""
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"rows": count(lit(1)), **metrics}.items()
    ]
    return rows.observe(observation, *aggregates), observation
