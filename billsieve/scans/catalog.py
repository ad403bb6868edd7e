"""Identify the input files in the local and store directories and derive their output names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    struct,
    when,
)

from billsieve.functions.names import last_segment
from billsieve.operators.first_rows import last_row_per_key
from billsieve.operators.joins import join_lookups_salted

# Maps each file kind to its origin and path pattern.
KINDS = {
    "local_png": ("local", r"data/raw/png/[^/]*\.(?i:png)"),
    "local_pdf": ("local", r"data/raw/pdfs/[^/]*\.(?i:pdf)"),
    "store_png": ("store", r"png/.*\.(?i:png)"),
    "store_pdf": ("store", r"pdfs/.*\.(?i:pdf)"),
}

# File kinds to ingest. When output names collide, later kinds take precedence.
INPUT_KINDS = ("local_png", "store_png", "store_pdf")


def is_input() -> Column:
    """Return whether the row's ``kind`` is in ``INPUT_KINDS``."""
    return col("kind").isin(*INPUT_KINDS)


def classify_files(listing: DataFrame) -> DataFrame:
    """Add ``name``, ``kind`` and, for inputs, ``output_name`` to a listing with ``origin`` and ``path``."""
    kind_exprs = [
        when((col("origin") == origin) & col("path").rlike(rf"(?s)\A{pattern}\z"), kind)
        for kind, (origin, pattern) in KINDS.items()
    ]
    classified = listing.withColumns(
        {"name": last_segment("path"), "kind": coalesce(*kind_exprs, lit("ignored"))}
    )
    return classified.withColumn(
        "output_name", when(is_input(), regexp_replace("name", r"\.[^.]*\z", ".json"))
    )


def catalog_files(listing: DataFrame) -> DataFrame:
    """Classify each file and add ``inputs_with_name``, the number of inputs that share its output name."""
    files = classify_files(listing)
    name_counts = (
        files.filter(is_input())
        .groupBy("output_name")
        .agg(count("*").alias("inputs_with_name"))
    )
    return join_lookups_salted(files, "path", (name_counts, ["output_name"])).select(
        "origin",
        "path",
        "name",
        "kind",
        "output_name",
        "inputs_with_name",
        "size_bytes",
    )


def deduplicate_inputs(files: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep one classified input per output name (``file_name``), by highest kind precedence, then greatest path."""
    precedence = array_position(lit(list(INPUT_KINDS)), col("kind")).alias("precedence")
    inputs = files.filter(is_input()).select(
        col("output_name").alias("file_name"), precedence, "path", *columns
    )
    return last_row_per_key(inputs, ["file_name"], struct("precedence", "path")).drop(
        "precedence"
    )
