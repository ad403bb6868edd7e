"""Train, save and apply the gradient-boosted tree classifier."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    lit,
    posexplode,
    size,
    when,
)

from billsieve.functions.labels import class_name, log_loss
from billsieve.model.features import FeaturePipeline
from billsieve.model.log_odds import (
    fit_intercept,
    sigmoid,
    with_log_odds,
    with_tree_contributions,
)
from billsieve.model.split import filter_split, save_splits
from billsieve.model.text_vectors import HashedWords, TextModel
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.files import qualify_path, read_json, write_metrics, write_json
from billsieve.sources.tables import read_table
from billsieve.sources.versions import new_version, resolve

# Many shallow trees, each subsampling half the rows and half the features. A high bin count
# lets a tree isolate rare values, such as a total of 0.
GBT_PARAMS = {
    "maxIter": 50,
    "maxDepth": 2,
    "stepSize": 0.2,
    "subsamplingRate": 0.5,
    "featureSubsetStrategy": "0.5",
    "maxBins": 256,
}

DECISION_THRESHOLD = 0.5

_SINGLE_TASK_ROWS = 2_000
_MAX_ROWS_PER_TASK = 1_000_000


def _num_training_tasks(num_rows: int) -> int:
    """Scale the task count with the square root of the row count, until tasks reach their maximum size.

    Each tree level runs as a separate Spark job, so per-task overhead adds up.
    """
    return math.ceil(
        max(math.sqrt(num_rows / _SINGLE_TASK_ROWS), num_rows / _MAX_ROWS_PER_TASK)
    )


@dataclass(frozen=True)
class LossModel:
    """GBT model and feature pipeline that predict the probability that a line's invoice has no loss."""

    features: FeaturePipeline
    trees: GBTClassificationModel
    intercept: float

    @classmethod
    def fit(
        cls, train: DataFrame, text_model: TextModel | None = None, seed: int = 42
    ) -> LossModel:
        """Fit the scaler on the training set, then train the classifier to predict ``label_num``."""
        return cls.fit_trees(FeaturePipeline.fit(train, text_model), train, seed)

    @classmethod
    def fit_trees(
        cls, features: FeaturePipeline, train: DataFrame, seed: int = 42
    ) -> LossModel:
        """Train the trees to predict ``label_num`` on the training set that ``features`` was fitted on.

        Subsampling depends on row position, so rows are first repartitioned and sorted by id. This makes the trees
        independent of the input layout and the cluster, and ensures that a retried task samples the same rows.
        """
        if features.scaler.rows == 0:
            raise ValueError(
                "There are no train rows: training needs lines from at least two invoice files"
            )
        num_tasks = _num_training_tasks(features.scaler.rows)

        def repartition_by_id(lines: DataFrame) -> DataFrame:
            return lines.repartition(num_tasks, "line_item_id").sortWithinPartitions(
                "line_item_id"
            )

        # Hashed vectors preserve partitioning, so compute them after the shuffle. Model embeddings need a join first.
        uses_hashing = isinstance(features.text, HashedWords)
        examples = (
            features.as_examples(repartition_by_id(train))
            if uses_hashing
            else repartition_by_id(features.as_examples(train))
        )
        training_data = checkpoint(examples.select("label_num", "features"))
        trees = GBTClassifier(labelCol="label_num", seed=seed, **GBT_PARAMS).fit(
            training_data
        )
        return cls(features, trees, fit_intercept(trees, training_data))

    def score(
        self, lines: DataFrame, threshold: float = DECISION_THRESHOLD
    ) -> DataFrame:
        """Add ``pred_prob`` (probability of no loss), ``pred_num`` (1 if above ``threshold``) and ``pred_label``."""
        return (
            with_log_odds(self.trees, self.features.as_examples(lines))
            .select(
                *lines.columns,
                sigmoid(col("log_odds") + self.intercept).alias("pred_prob"),
            )
            .withColumn("pred_num", (col("pred_prob") > threshold).cast("int"))
            .withColumn("pred_label", class_name("pred_num"))
        )

    def loss_curve(self, splits: DataFrame, *split_names: str) -> DataFrame:
        """Compute each named split's log loss by number of ``trees`` in a single pass; null for an empty split.

        The intercept is fitted after the last tree, so it only applies to the final boosting iteration.
        """
        examples = self.features.as_examples(
            splits.filter(col("split").isin(*split_names))
        )
        grouped = (
            with_tree_contributions(self.trees, examples)
            .groupBy("split", "label_num", "steps")
            .count()
        )
        cumulative_log_odds = aggregate(
            "steps",
            array(lit(0.0)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        staged = grouped.select(
            "*", posexplode(cumulative_log_odds).alias("trees", "log_odds")
        ).filter(col("trees") > 0)
        intercept = when(col("trees") == size("steps"), self.intercept).otherwise(0.0)
        losses = staged.withColumn(
            "loss", log_loss(sigmoid(col("log_odds") + intercept))
        )
        weights = {
            name: when(col("split") == name, col("count")) for name in split_names
        }
        means = [
            (F.sum(weights[name] * col("loss")) / F.sum(weights[name])).alias(
                f"{name}_log_loss"
            )
            for name in split_names
        ]
        return losses.groupBy("trees").agg(*means)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the trees, intercept, scaler and text-vector settings as one version that replaces any earlier model."""
        with new_version(spark, model_dir) as version_dir:
            self.trees.save(f"{version_dir}/trees")
            write_json(spark, f"{version_dir}/intercept.json", self.intercept)
            self.features.save(spark, version_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, text_model: TextModel | None = None
    ) -> LossModel:
        """Load the current version of a saved model, or the specific version that ``model_dir`` points to."""
        version_dir = resolve(spark, model_dir)
        trees = GBTClassificationModel.load(f"{version_dir}/trees")
        return cls(
            FeaturePipeline.load(spark, version_dir, text_model),
            trees,
            read_json(spark, f"{version_dir}/intercept.json"),
        )


def model_folder(out_dir: str) -> str:
    """Return the model directory within a job's output directory."""
    return f"{out_dir}/model"


def train_and_save(
    lines: DataFrame, out_dir: str, text_model: TextModel | None = None
) -> tuple[LossModel, DataFrame]:
    """Write the splits of labelled ``lines``, fit and save the model, and report its validation loss.

    Returns the model and the saved splits.
    """
    spark = lines.sparkSession
    splits = save_splits(lines, out_dir)
    model = LossModel.fit(filter_split(splits, "train"), text_model)
    curve, _ = run_concurrently(
        spark,
        lambda: sorted(model.loss_curve(splits, "val").collect()),
        lambda: model.save(spark, model_folder(out_dir)),
    )
    write_metrics(spark, out_dir, "training", val_log_loss=[loss for _, loss in curve])
    return model, splits


def resolve_or_train_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    model_dir: str | None,
    text_model: TextModel | None,
) -> str:
    """Return the path of the current model version. If ``model_dir`` is None, first train a model in ``out_dir``."""
    if model_dir is None:
        train_and_save(
            read_table(spark, data_dir, "training_lines"), out_dir, text_model
        )
    return qualify_path(spark, resolve(spark, model_dir or model_folder(out_dir)))
