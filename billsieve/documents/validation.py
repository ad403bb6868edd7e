"""Validate delivered files and compute ingestion metrics that account for every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    when,
)

from billsieve.documents.template import LEAF_PATHS, build_template_shape
from billsieve.documents.versions import get_latest_documents, delivery_counts
from billsieve.functions.money import null_as_zero
from billsieve.functions.names import is_json_name
from billsieve.functions.strict_json import (
    IS_NON_EMPTY,
    JSON_TYPE,
    array_of,
    parse_object,
)
from billsieve.sources.tables import write_table

_VALIDATION_SHAPE = build_template_shape(IS_NON_EMPTY, array_of(JSON_TYPE))


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file name with its latest ``content`` and validation ``status``.

    The status is 'ignored' (not a '.json' name), 'unreadable', 'no_lines' or 'ok'. Readable files also
    get their ``line_count`` and the number of template fields that are absent, null or ''.
    """
    files = delivery_counts(deliveries).join(
        get_latest_documents(deliveries), "file_name", "left"
    )
    is_readable = isnotnull("outline")
    item_count = null_as_zero(
        array_size(
            F.filter("outline.line_items", lambda json_type: json_type == "object")
        )
    )
    non_empty_flags = array(*[f"outline.{path}" for path in LEAF_PATHS.values()])
    missing_count = len(LEAF_PATHS) - array_size(
        F.filter(non_empty_flags, lambda is_non_empty: is_non_empty)
    )
    status = (
        when(~is_json_name("file_name"), "ignored")
        .when(~is_readable, "unreadable")
        .when(item_count == 0, "no_lines")
        .otherwise("ok")
    )
    columns = {
        "status": status,
        "line_count": when(is_readable, item_count),
        "missing_fields": when(is_readable, missing_count),
    }
    return (
        files.withColumn("outline", parse_object("content", _VALIDATION_SHAPE))
        .withColumns(columns)
        .drop("outline")
    )


def save_validated_files(deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Write :func:`validate_files` output in one pass, partitioned into accepted, quarantined and ignored files."""
    status = col("status")
    partition_value = (
        when(status == "unreadable", "quarantined")
        .when(status == "ignored", "ignored")
        .otherwise("accepted")
    )
    return write_table(
        validate_files(deliveries).withColumn("shelf", partition_value),
        out_dir,
        "judged_files",
        apart_by="shelf",
    )


def count_deliveries(validated: DataFrame) -> DataFrame:
    """Aggregate :func:`validate_files` output into one row, counting each delivery in exactly one category."""
    status_to_metric = {
        "ignored": "ignored",
        "unreadable": "unreadable",
        "no_lines": "without_lines",
        "ok": "loaded",
    }
    return validated.agg(
        null_as_zero(F.sum("deliveries")).alias("deliveries"),
        null_as_zero(F.sum("deliveries") - F.sum("versions")).alias("repeated"),
        null_as_zero(F.sum("versions") - count("*")).alias("superseded"),
        *[
            count_if(col("status") == status).alias(metric)
            for status, metric in status_to_metric.items()
        ],
        null_as_zero(F.sum("line_count")).alias("line_items"),
        null_as_zero(F.max("line_count")).cast("bigint").alias("max_line_items"),
    )
