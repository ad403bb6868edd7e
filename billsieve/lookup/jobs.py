"""Jobs that match requests (``lookup_requests``), documents and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.lookup.answers import read_index, save_answers
from billsieve.lookup.matching import audit_matches
from billsieve.session import output_folder
from billsieve.sources.tables import read_table


def lookup_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Process all logged requests. ``predictions_dir`` is a directory or CSV file and defaults to ``data_dir``."""
    requests = read_table(spark, data_dir, "lookup_requests").select(
        "request_id", "requested_name"
    )
    responses = save_answers(
        requests,
        read_index(spark, data_dir, predictions_dir),
        output_folder(spark, out_dir),
    )
    return responses.drop("line_item_id")


def prediction_match_audit(
    spark: SparkSession, data_dir: str, *, predictions_dir: str | None = None
) -> DataFrame:
    """Report which file's prediction a lookup would return for each document."""
    index = read_index(spark, data_dir, predictions_dir)
    return audit_matches(index.names, index.predictions)
