"""Classification metrics, each computed in one aggregation over ``label_num``, ``pred_num`` and ``pred_prob``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from billsieve.functions.labels import CLASS_NAMES, log_loss
from billsieve.functions.money import null_as_zero

# Confusion matrix cells keyed by (actual, predicted) class. Class 1 (no loss) is the positive class.
OUTCOMES = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (0, 0): "true_negatives",
    (1, 0): "false_negatives",
}


def confusion_matrix_aggregates() -> list[Column]:
    """Return aggregate expressions for the four cells of the confusion matrix."""
    label = col("label_num")
    prediction = col("pred_num")
    return [
        count_if((label == actual) & (prediction == predicted)).alias(name)
        for (actual, predicted), name in OUTCOMES.items()
    ]


def summarise_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with accuracy and log loss."""
    line_count = count("*")
    correct_count = count_if(col("pred_num") == col("label_num"))
    return scored.agg(
        line_count.alias("line_count"),
        correct_count.alias("correct_count"),
        try_divide(correct_count, line_count).alias("accuracy"),
        avg(log_loss(col("pred_prob"))).alias("log_loss"),
    )


def confusion_table(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix, with a row per actual class and a column per predicted class."""
    rows = [
        struct(
            lit(name),
            *[null_as_zero(OUTCOMES[actual, predicted]) for predicted in (0, 1)],
        )
        for actual, name in enumerate(CLASS_NAMES)
    ]
    columns = ["actual_label", *[f"predicted_{name}" for name in CLASS_NAMES]]
    return scored.agg(*confusion_matrix_aggregates()).select(
        inline(array(*rows)).alias(*columns)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return null_as_zero(try_divide(numerator, denominator))


def build_classification_report(scored: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, then macro and weighted averages. 0/0 is reported as 0."""
    class_metrics, supports = [], []
    for label, other_label in ((0, 1), (1, 0)):
        tp = col(OUTCOMES[label, label])
        predicted, support = tp + col(OUTCOMES[other_label, label]), tp + col(
            OUTCOMES[label, other_label]
        )
        class_metrics.append(
            [
                _safe_divide(tp, predicted),
                _safe_divide(tp, support),
                _safe_divide(2 * tp, predicted + support),
            ]
        )
        supports.append(support)

    line_count = supports[0] + supports[1]
    macro_avg = [
        (negative + positive) / 2 for negative, positive in zip(*class_metrics)
    ]
    weighted_avg = [
        _safe_divide(negative * supports[0] + positive * supports[1], line_count)
        for negative, positive in zip(*class_metrics)
    ]
    rows = zip(
        [*CLASS_NAMES, "macro avg", "weighted avg"],
        [*class_metrics, macro_avg, weighted_avg],
        [*supports, line_count, line_count],
    )
    report_array = array(
        *[struct(lit(name), *values, support) for name, values, support in rows]
    )
    return scored.agg(*confusion_matrix_aggregates()).select(
        inline(report_array).alias("class_name", "precision", "recall", "f1", "support")
    )


def compute_calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean score and the observed no-loss rate for each non-empty score bin, indexed from 0."""
    bin_index = least(floor(col("pred_prob") * num_bins), lit(num_bins - 1)).cast("int")
    return scored.groupBy(bin_index.alias("band")).agg(
        count("*").alias("line_count"),
        avg("pred_prob").alias("mean_pred_prob"),
        avg("label_num").alias("share_without_loss"),
        F.sum("saving_loss").alias("loss"),
    )
