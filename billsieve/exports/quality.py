"""Data quality checks that preview how cleaning and loading would affect an export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from billsieve.exports.cleaning import CLEANERS, COLUMN_KINDS, EXPECTED_COLUMNS
from billsieve.functions.money import digits_amount, signed_amount
from billsieve.functions.nested import text_map
from billsieve.functions.text import clean_text, empty_as_null, null_as_empty, strip
from billsieve.operators.parallelism import coalesce_for_sketch

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def count_missing_values(lines: DataFrame) -> DataFrame:
    """Report whether each expected column is ``present`` and count its missing values before and after cleaning."""
    row_count, column_stats = count(lit(1)), []
    for name, kind in COLUMN_KINDS.items():
        if name in lines.columns:
            # Only blank text is cleaned to null, so trimming gives the same null count as full cleaning.
            cleaned = (
                empty_as_null(strip(name)) if kind == "text" else CLEANERS[kind](name)
            )
            non_null_counts = count(empty_as_null(name)), count(cleaned)
        else:
            non_null_counts = [lit(None).cast("bigint")] * 2
        column_stats.append(struct(lit(name), lit(kind), *non_null_counts))
    counts = lines.agg(row_count.alias("rows"), array(*column_stats).alias("columns"))
    return counts.select(
        "rows", inline("columns").alias("column_name", "kind", "before", "after")
    ).selectExpr(
        "column_name",
        "kind",
        "before IS NOT NULL AS present",
        "rows - before AS missing_before",
        "rows - after AS missing_after",
    )


def find_lossy_cells(lines: DataFrame) -> DataFrame:
    """Return the amounts that change or fail to parse when stripped to digits and dots, each with a ``reason``."""
    raw = col("raw_text")
    signed = col("signed_value")
    stripped = col("stripped_value")
    reason = (
        when(stripped.isNull(), "unreadable")
        .when(raw.contains("%"), "percent")
        .when(signed.isNull(), "extra_text")
        .when(raw.rlike("[eE]"), "exponent")
        .otherwise("sign")
    )
    # Nearly all values are plain amounts on which both parsers agree, so skip parsing them.
    needs_parsing = (raw != "") & ~raw.rlike(r"\A\$?[0-9][0-9,]*+\.?[0-9]*+\z")
    amounts_by_column = text_map(
        {name: col(name) for name in EXPECTED_COLUMNS["numeric"]}
    )
    return (
        lines.select(
            "row_no", explode(amounts_by_column).alias("column_name", "raw_text")
        )
        .filter(needs_parsing)
        .withColumns(
            {"signed_value": signed_amount(raw), "stripped_value": digits_amount(raw)}
        )
        .filter(~(signed == stripped).eqNullSafe(True))
        .withColumn("reason", reason)
    )


def find_duplicate_invoice_numbers(lines: DataFrame) -> DataFrame:
    """Return the invoice numbers shared by multiple files, which a load would merge into the ``kept_file``'s invoice.

    Rows are pre-aggregated by (number, file) and by (number, vendor) to avoid skew: the large group of lines
    with a null invoice number is spread over many tasks.
    """
    number_col = "invoice_number"
    file_col = "file_name"
    vendor_col = "vendor_name"
    normalised = lines.withColumns(
        {number_col: empty_as_null(number_col), vendor_col: clean_text(vendor_col)}
    )
    partial_aggs = normalised.groupingSets(
        [[number_col, file_col], [number_col, vendor_col]],
        number_col,
        file_col,
        vendor_col,
    ).agg(count("*").alias("lines"), F.min("row_no").alias("first_row"))
    is_file_group = isnotnull(file_col)
    file_first_row = when(is_file_group, col("first_row"))
    line_count = F.sum(when(is_file_group, col("lines")))
    return (
        partial_aggs.groupBy(number_col)
        .agg(
            min_by(file_col, file_first_row).alias("kept_file"),
            count_if(is_file_group).alias("file_count"),
            count_if(~is_file_group).alias("vendor_count"),
            line_count.alias("line_count"),
            (line_count - min_by("lines", file_first_row)).alias("foreign_lines"),
        )
        .filter(col("file_count") > 1)
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct file, invoice, vendor and customer counts in a single pass using HyperLogLog sketches."""
    entity_keys = {
        "files": [col("file_name")],
        "invoices": [col("invoice_number")],
        "vendors": [clean_text("vendor_name")],
        "customers": [clean_text("buyer_name"), clean_text("buyer_address")],
    }
    hashes = lines.select(
        [
            xxhash64(*map(null_as_empty, key_columns)).alias(entity)
            for entity, key_columns in entity_keys.items()
        ]
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(entity, _SKETCH_BITS)).alias(entity)
        for entity in entity_keys
    ]
    totals = coalesce_for_sketch(hashes).agg(count("*").alias("row_count"), *estimates)
    return totals.unpivot("row_count", list(entity_keys), "entity", "estimate").select(
        "entity", "estimate", "row_count"
    )
