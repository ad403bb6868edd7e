"""Jobs that evaluate predictions (``scored_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.evaluation import leakage, metrics, publishing
from billsieve.evaluation.curves import Curves, approximate_roc
from billsieve.model.classifier import train_and_save
from billsieve.model.text_vectors import TextModel
from billsieve.session import output_folder
from billsieve.sources.formats import read_json_lines, write_csv, write_json_lines
from billsieve.sources.tables import read_table


def _read_scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_lines")


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    trained_dir: str | None = None,
    target: str | None = None,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Evaluate a saved model on its test split and publish the reports.

    ``trained_dir`` is the output folder of a training run. If omitted, a model is first trained on ``training_lines``.
    """
    out_dir = output_folder(spark, out_dir)
    if trained_dir is None:
        train_and_save(
            read_table(spark, data_dir, "training_lines"), out_dir, text_model
        )
    return publishing.evaluate(
        spark, trained_dir or out_dir, out_dir, target, text_model
    )


def publish_evaluation_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the predictions and their reports; return the predictions read back from the published files."""
    target = output_folder(spark, out_dir)
    publishing.publish_reports(_read_scored_lines(spark, data_dir), target)
    return publishing.read_published_predictions(spark, target)


def metric_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accuracy and log loss as JSON."""
    summary = metrics.summarise_metrics(_read_scored_lines(spark, data_dir))
    path = f"{output_folder(spark, out_dir)}/metrics_summary.json"
    write_json_lines(summary, path)
    return read_json_lines(spark, path, summary.schema)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    return metrics.build_classification_report(_read_scored_lines(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by actual and predicted class."""
    return metrics.confusion_table(_read_scored_lines(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, with a point for every distinct score."""
    return Curves(_read_scored_lines(spark, data_dir)).roc()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return Curves(_read_scored_lines(spark, data_dir)).area()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve, with a point for every distinct score."""
    return Curves(_read_scored_lines(spark, data_dir)).precision_recall()


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC curve with 101 points, for plotting."""
    return approximate_roc(_read_scored_lines(spark, data_dir))


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of lines approved, the leakage cost and the loss avoided."""
    return leakage.summarise_leakage(_read_scored_lines(spark, data_dir))


def false_positives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the false positives (lines approved despite a loss) as CSV."""
    leaked_lines = leakage.find_leaked_lines(_read_scored_lines(spark, data_dir))
    write_csv(leaked_lines, f"{output_folder(spark, out_dir)}/false_positives.csv")
    return leaked_lines


def invoice_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice file as approved or flagged, and report whether the decision was correct."""
    return leakage.classify_files(_read_scored_lines(spark, data_dir))


def approval_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and leakage cost at each approval threshold from 0% to 100%."""
    return leakage.sweep_thresholds(_read_scored_lines(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure probability calibration over ten equal-width score bins."""
    return metrics.compute_calibration(_read_scored_lines(spark, data_dir))
