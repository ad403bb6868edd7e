"""ROC and precision-recall curves. The positive class is 1 (no loss)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from billsieve.functions.nested import number_array
from billsieve.operators.ordering import running_totals
from billsieve.operators.parallelism import coalesce_for_sketch

_SKETCHED_POSITIVES = 1_000
_SKETCH_ACCURACY = 2_000


class Curves:
    """Exact curves with one ``point`` per distinct score, in descending score order.

    Lines are first counted per score, which collapses any number of ties into one row. Cumulative counts are
    then computed over range partitions, so the distinct scores don't have to fit in a single task.
    """

    def __init__(self, predictions: DataFrame):
        is_positive = col("label_num") == 1
        score_counts = predictions.groupBy(col("pred_prob").alias("threshold")).agg(
            count_if(is_positive).alias("tied_positives"),
            count_if(~is_positive).alias("tied_negatives"),
        )
        increments = {
            "point": lit(1),
            "true_positives": col("tied_positives"),
            "false_positives": col("tied_negatives"),
        }
        self._points, totals = running_totals(
            score_counts, [desc("threshold")], increments
        )
        self._positives = lit(totals["true_positives"]).cast("bigint")
        self._negatives = lit(totals["false_positives"]).cast("bigint")

    def _from_origin(self) -> DataFrame:
        """Return the curve points plus the origin (point 0), where no line is predicted positive."""
        origin = self._points.sparkSession.sql(
            "SELECT 0L, CAST(NULL AS DOUBLE), 0L, 0L"
        )
        return self._points.select(
            "point", "threshold", "true_positives", "false_positives"
        ).union(origin)

    def roc(self) -> DataFrame:
        """Return true and false positive counts and rates at each threshold."""
        tpr = try_divide("true_positives", self._positives)
        fpr = try_divide("false_positives", self._negatives)
        return self._from_origin().withColumns({"tpr": tpr, "fpr": fpr})

    def precision_recall(self) -> DataFrame:
        """Return precision and recall at each threshold; point 0 has precision 1 and recall 0."""
        true_positives = col("true_positives")
        is_origin = col("point") == 0
        precision = when(is_origin, 1.0).otherwise(
            true_positives / (true_positives + col("false_positives"))
        )
        recall = when(is_origin, 0.0).otherwise(
            try_divide(true_positives, self._positives)
        )
        return self._from_origin().select(
            "point", "threshold", precision.alias("precision"), recall.alias("recall")
        )

    def area(self) -> DataFrame:
        """Return one row with the ROC AUC: the probability that a positive outscores a negative (ties count half)."""
        concordant_pairs = col("tied_negatives") * (
            col("true_positives") - col("tied_positives") / 2
        )
        auc = try_divide(
            F.sum(concordant_pairs), self._positives.cast("double") * self._negatives
        )
        return self._points.agg(
            self._positives.alias("positives"),
            self._negatives.alias("negatives"),
            auc.alias("auc"),
        )


def _quantiles(values: Column, probabilities: list[float]) -> Column:
    return percentile_approx(
        values, number_array(probabilities, "double"), _SKETCH_ACCURACY
    )


def approximate_roc(predictions: DataFrame) -> DataFrame:
    """Estimate the true positive rate (TPR) at each 1% step of false positive rate (FPR), in one pass without a sort.

    A quantile sketch of the negative scores gives the threshold for each target FPR. A second sketch gives
    1,000 evenly spaced quantiles of the positive scores; the TPR is the fraction strictly above the threshold.
    """
    score = col("pred_prob")
    is_positive = col("label_num") == 1
    fpr_pct = col("fpr_pct")
    midpoints = [
        (index + 0.5) / _SKETCHED_POSITIVES for index in range(_SKETCHED_POSITIVES)
    ]
    specificities = [(100 - percent) / 100 for percent in range(100)]
    sketches = coalesce_for_sketch(predictions).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        _quantiles(when(is_positive, score), midpoints).alias("positive_scores"),
        _quantiles(when(~is_positive, score), specificities).alias("barred_scores"),
    )
    threshold = coalesce(get("barred_scores", fpr_pct), lit(float("-inf")))
    count_above_threshold = array_size(
        F.filter("positive_scores", lambda positive_score: positive_score > threshold)
    )
    tpr = when(col("negatives") > 0, count_above_threshold / _SKETCHED_POSITIVES)
    fpr_grid = sketches.withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
    return fpr_grid.select("fpr_pct", tpr.alias("tpr"), "positives", "negatives")
