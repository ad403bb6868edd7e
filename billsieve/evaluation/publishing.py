"""Evaluate a saved model and publish its predictions and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, try_divide

from billsieve.audit.totals import TRAINING_COLUMNS
from billsieve.evaluation import metrics
from billsieve.evaluation.curves import Curves
from billsieve.evaluation.leakage import with_label_names
from billsieve.model.classifier import LossModel, model_folder
from billsieve.model.split import filter_split
from billsieve.model.text_vectors import TextModel
from billsieve.session import run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.formats import read_csv, write_csv, write_json_lines
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.tables import (
    cast_to_schema,
    read_with_inferred_schema,
    write_table,
)

log = logging.getLogger(__name__)

PREDICTIONS_FILE = "predictions.csv"
PREDICTIONS_SCHEMA = (
    f"{SCHEMAS['scored_lines']}, pred_label string, actual_label string"
)
AUDITED_PREDICTION_COLUMNS = (
    *TRAINING_COLUMNS,
    "label_num",
    "pred_num",
    "pred_prob",
    "pred_label",
    "actual_label",
)
AUDITED_PREDICTIONS_SCHEMA = f"{PREDICTIONS_SCHEMA}, corrected_total_amount double, invoice_label string, label string"

Reports = dict[str, Callable[[], DataFrame]]


def _publish_each(reports: Reports, target: str) -> dict[str, str]:
    statuses = {}
    for name, build_report in reports.items():
        write_report = write_json_lines if name.endswith(".json") else write_csv
        try:
            write_report(build_report(), f"{target}/{name}")
            statuses[name] = "published"
        except Exception as error:
            log.exception("The report %s wasn't published", name)
            statuses[name] = f"failed: {type(error).__name__}"
    return statuses


def _format_predictions(scored: DataFrame) -> DataFrame:
    labelled = with_label_names(scored)
    is_audited = set(TRAINING_COLUMNS) <= set(scored.columns)
    return (
        labelled.select(*AUDITED_PREDICTION_COLUMNS)
        if is_audited
        else cast_to_schema(labelled, PREDICTIONS_SCHEMA)
    )


def publish_reports(
    scored: DataFrame, target: str, curves: Curves | None = None
) -> dict[str, str]:
    """Write the predictions and their report tables to ``target``, overwriting previous output.

    The predictions include the audit columns if ``scored`` has them. A failed report doesn't stop the others.
    Records and returns the status of each report. Raises ``OSError`` if the predictions fail to publish, so that
    stale predictions aren't mistaken for current ones.
    """
    spark = scored.sparkSession
    get_curves = cache(lambda: curves or Curves(scored))
    report_groups: list[Reports] = [
        {PREDICTIONS_FILE: lambda: _format_predictions(scored)},
        {"metrics_summary.json": lambda: metrics.summarise_metrics(scored)},
        {
            "classification_report.csv": lambda: metrics.build_classification_report(
                scored
            )
        },
        {"confusion_matrix.csv": lambda: metrics.confusion_table(scored)},
        {
            "roc_curve.csv": lambda: get_curves().roc(),
            "precision_recall_curve.csv": lambda: get_curves().precision_recall(),
        },
    ]
    results = run_concurrently(
        spark, *[partial(_publish_each, reports, target) for reports in report_groups]
    )
    statuses = {name: status for result in results for name, status in result.items()}
    write_metrics(spark, target, "reports", **statuses)
    if statuses[PREDICTIONS_FILE] != "published":
        raise OSError(
            f"The predictions weren't published to {target}: {statuses[PREDICTIONS_FILE]}"
        )
    return statuses


def read_published_predictions(
    spark: SparkSession, target: str, schema: str = PREDICTIONS_SCHEMA
) -> DataFrame:
    """Read the columns in ``schema`` from the predictions written by :func:`publish_reports`."""
    return read_csv(spark, f"{target}/{PREDICTIONS_FILE}", schema)


def evaluate(
    spark: SparkSession,
    trained_dir: str,
    out_dir: str,
    target: str | None = None,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Score the test split in ``trained_dir`` with the model saved there, without refitting.

    Writes the table ``scored_lines``, publishes the reports to ``target`` (``<out_dir>/reports`` by
    default) and returns one row of summary metrics.
    """
    model, splits = run_concurrently(
        spark,
        lambda: LossModel.load(spark, model_folder(trained_dir), text_model),
        lambda: read_with_inferred_schema(spark, trained_dir, "splits"),
    )
    scored = write_table(
        with_label_names(model.score(filter_split(splits, "test"))),
        out_dir,
        "scored_lines",
    )
    curves, target = Curves(scored), target or f"{out_dir}/reports"
    auc_row, _ = run_concurrently(
        spark, curves.area().first, lambda: publish_reports(scored, target, curves)
    )

    line_count = count("*")
    return scored.agg(
        count_distinct("file_name").alias("test_files"),
        line_count.alias("test_lines"),
        *metrics.confusion_matrix_aggregates(),
        try_divide(count_if(col("pred_num") == col("label_num")), line_count).alias(
            "accuracy"
        ),
        lit(auc_row["auc"]).cast("double").alias("roc_auc"),
    )
