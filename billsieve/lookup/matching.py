"""Match requested names to documents, and documents to predictions.

Both steps fall back on substring matching. They run once per distinct name and use
:func:`~billsieve.operators.substrings.join_on_substring` to avoid pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    left,
    length,
    lower,
    min_by,
    when,
)

from billsieve.functions.money import null_as_zero
from billsieve.functions.names import base_name, is_json_name
from billsieve.operators.substrings import join_on_substring


def document_names(deliveries: DataFrame) -> DataFrame:
    """Return the distinct '.json' file names."""
    return deliveries.filter(is_json_name("file_name")).select("file_name").distinct()


def get_first_predictions(scored_lines: DataFrame) -> DataFrame:
    """Return the id, label and prediction of the first line per ``scored_file``, the only line a lookup can return."""
    first_line_aggs = [
        min_by(name, "line_item_id").alias(name) for name in ("label_num", "pred_num")
    ]
    return scored_lines.groupBy(col("file_name").alias("scored_file")).agg(
        F.min("line_item_id").alias("first_line"), *first_line_aggs
    )


def resolve_names(base_names: DataFrame, documents: DataFrame) -> DataFrame:
    """Resolve each base name in ``asked_name`` to a ``file_name``, or null if there is no match.

    Exact matches take precedence and are found with an equi-join. Only the remaining names use substring matching,
    and resolve to the lexicographically smallest file name whose base name contains them.
    """
    file_name = col("file_name")
    exact_lookup = documents.select(
        left(file_name, length(file_name) - len(".json")).alias("asked_name"),
        file_name.alias("exact"),
    )
    requested = base_names.join(exact_lookup, "asked_name", "left")
    requested = requested.withColumn(
        "fragment", when(isnull("exact"), col("asked_name"))
    )
    matches = join_on_substring(
        requested, documents, base_name(file_name), F.min(file_name).alias("containing")
    )
    return matches.select(
        "asked_name", coalesce("exact", "containing").alias("file_name")
    )


def match_predictions(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each document to the earliest :func:`get_first_predictions` row whose file name contains its base name.

    ``candidate_files`` counts the matching files; it and the prediction columns are null if there is no match.
    """
    earliest_aggs = [
        min_by(name, "first_line").alias(name) for name in predictions.columns
    ]
    candidate_count = count("*").alias("candidate_files")
    keyed = documents.withColumn("fragment", base_name("file_name"))
    return join_on_substring(
        keyed, predictions, lower("scored_file"), *earliest_aggs, candidate_count
    ).drop("fragment")


def audit_matches(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Classify each document by whether a lookup returns its 'own' prediction, a 'foreign' one or 'none'.

    A document is 'shadowed' if it has a prediction but another file's takes precedence, e.g. '17.json' over '7.json'.
    """
    own_predictions = predictions.select(
        col("scored_file").alias("file_name"), col("first_line").alias("own_line")
    )
    matched_file = col("scored_file")
    status = (
        when(matched_file.isNull(), "none")
        .when(matched_file == col("file_name"), "own")
        .when(isnotnull("own_line"), "shadowed")
        .otherwise("foreign")
    )
    matches = match_predictions(documents, predictions).join(
        own_predictions, "file_name", "left"
    )
    return matches.select(
        "file_name",
        status.alias("status"),
        matched_file.alias("matched_file"),
        null_as_zero("candidate_files").alias("candidate_files"),
    )
