"""CSV and JSON Lines readers and writers for exchanging tables with other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billsieve.sources.csv_files import read_records_strict
from billsieve.sources.tables import cast_to_schema
from billsieve.sources.versions import current_version, new_version, resolve

# RFC 4180 quoting. Setting the line separator explicitly preserves carriage returns inside values.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable (one task reads each file), so cap their size.
_ROWS_PER_CSV_FILE = 500_000


def write_csv(rows: DataFrame, output: str) -> None:
    """Write standard CSV files with a header, replacing any previous output. Null and '' are written identically."""
    with new_version(rows.sparkSession, output) as version_dir:
        rows.write.options(
            quoteAll=True, maxRecordsPerFile=_ROWS_PER_CSV_FILE, **_CSV_DIALECT
        ).csv(version_dir)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` by name from :func:`write_csv` output or external CSV files.

    Empty cells are null, and a malformed record fails the job.
    """
    version_dir = current_version(spark, path)
    if version_dir is None:
        return read_records_strict(spark, path, schema)
    return cast_to_schema(
        spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_DIALECT).csv(
            version_dir
        ),
        schema,
    )


def write_json_lines(rows: DataFrame, output: str) -> None:
    """Write one UTF-8 JSON record per row, including null fields, replacing any previous output."""
    with new_version(rows.sparkSession, output) as version_dir:
        rows.write.json(version_dir, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a versioned output or plain JSON Lines files with an explicit schema. Missing fields are null."""
    return spark.read.schema(schema).json(resolve(spark, path), mode="FAILFAST")
