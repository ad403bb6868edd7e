"""Log odds from gradient-boosted trees: totals, per-tree contributions and the calibration intercept."""

from __future__ import annotations

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, rint, zip_with

from billsieve.functions.nested import number_array

# Spark's GBT margin is half the log odds.
_LOG_ODDS_PER_MARGIN = 2


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


def with_log_odds(model: GBTClassificationModel, examples: DataFrame) -> DataFrame:
    """Add the ensemble's ``log_odds`` for class 1."""
    return model.transform(examples).withColumn(
        "log_odds", vector_to_array("rawPrediction")[1] * _LOG_ODDS_PER_MARGIN
    )


def _leaf_predictions(node: JavaObject) -> list[float]:
    """Return the leaf predictions under a Spark ML tree node from left to right, matching ``leafCol`` indices."""
    if node.getClass().getSimpleName() == "LeafNode":
        return [node.prediction()]
    return _leaf_predictions(node.leftChild()) + _leaf_predictions(node.rightChild())


def with_tree_contributions(
    model: GBTClassificationModel, examples: DataFrame
) -> DataFrame:
    """Add ``steps``, an array of each tree's contribution to the log odds."""
    leaf_values = [
        [
            _LOG_ODDS_PER_MARGIN * weight * value
            for value in _leaf_predictions(tree.rootNode())
        ]
        for tree, weight in zip(model._java_obj.trees(), model.treeWeights, strict=True)
    ]
    leaf_ids = vector_to_array("leaves").cast("array<int>")
    contributions = zip_with(
        number_array(leaf_values, "array<double>"),
        leaf_ids,
        lambda values, leaf: values[leaf],
    )
    return model.transform(examples, {model.leafCol: "leaves"}).withColumn(
        "steps", contributions
    )


def fit_intercept(model: GBTClassificationModel, examples: DataFrame) -> float:
    """Find the log-odds offset that makes the mean predicted probability equal the class 1 rate.

    Spark's boosting takes plain gradient steps, so with fifty trees probabilities top out at about 99%.
    Without the intercept it would overstate every risk when the loss rate is below about 1%.
    """
    # Each tree's contribution is bounded, so there are at most a few thousand bins of width 0.01 to collect.
    bins = with_log_odds(model, examples).groupBy(rint(col("log_odds") * 100) / 100)
    log_odds, counts, positives = np.array(
        sorted(bins.agg(count("*"), F.sum("label_num")).collect())
    ).T
    if positives.sum() in (0, counts.sum()):
        return 0.0
    low, high = -50.0, 50.0
    while high - low > 1e-9:
        intercept = (low + high) / 2
        expected = (counts / (1 + np.exp(-log_odds - intercept))).sum()
        low, high = (
            (intercept, high) if expected < positives.sum() else (low, intercept)
        )
    return low
