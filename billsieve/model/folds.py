"""Cross-validation grouped by invoice file: every line is scored by a model that was not trained on its file."""

from __future__ import annotations

import statistics
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billsieve.evaluation.curves import Curves
from billsieve.evaluation.metrics import summarise_metrics
from billsieve.functions.labels import label_num
from billsieve.model.classifier import LossModel
from billsieve.model.features import TEXT_VECTOR, FeaturePipeline, with_text_vector
from billsieve.model.scaling import NUMERIC_FEATURES
from billsieve.model.text_vectors import HashedWords, TextModel
from billsieve.operators.draws import RandomOrder
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.session import cache_bytes, checkpoint, run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.tables import observe_counts, write_table

# During training, boosting caches each row's bin indices, label, residual and last three scores.
_BYTES_PER_FEATURE = 4
_BYTES_PER_ROW = 200
_CACHE_FRACTION = 0.75


def assign_folds(lines: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``label_num`` and a 1-based ``fold``, assigned per file. Fold sizes differ by at most one file."""
    order = RandomOrder(
        lines.select("file_name").distinct(), "file_name", "folds", seed
    )
    if order.size < folds:
        raise ValueError(
            f"{folds} folds need as many invoice files, but there are only {order.size}"
        )
    boundary_tasks = [
        partial(order.among_first, order.size * fold // folds)
        for fold in range(1, folds)
    ]
    fold = folds - sum(
        is_before.cast("int")
        for is_before in run_concurrently(lines.sparkSession, *boundary_tasks)
    )
    return lines.withColumns({"label_num": label_num(), "fold": fold})


def _max_concurrent_folds(train_rows: int, num_features: int, memory_bytes: int) -> int:
    """Estimate how many folds can be cached at once. Spilled rows are read from disk for every tree level."""
    fold_bytes = train_rows * (_BYTES_PER_ROW + _BYTES_PER_FEATURE * num_features)
    return max(int(memory_bytes * _CACHE_FRACTION / fold_bytes), 1)


def cross_validate(
    lines: DataFrame, out_dir: str, text_model: TextModel | None = None, folds: int = 5
) -> DataFrame:
    """Write ``fold_predictions`` and report per-fold accuracy and ROC AUC with their mean and standard deviation.

    Description vectors are computed independently per row, so the folds share them. Scaling and trees are fitted per fold.
    """
    spark = lines.sparkSession
    assigned = assign_folds(lines, folds)
    fold_ids = range(1, folds + 1)
    vectorizer = text_model or HashedWords()
    base_cols = ("line_item_id", "file_name", "fold", "label_num")
    rows, observation = observe_counts(
        with_text_vector(ensure_parallelism(assigned), vectorizer).select(
            *base_cols, *NUMERIC_FEATURES, TEXT_VECTOR
        )
    )
    embedded = checkpoint(rows)

    def predict_fold(fold: int) -> DataFrame:
        held_out = col("fold") == fold
        model = LossModel.fit_trees(
            FeaturePipeline.fit(assigned.filter(~held_out), text_model),
            embedded.filter(~held_out),
        )
        return model.score(embedded.filter(held_out)).select(
            *base_cols, "pred_num", "pred_prob"
        )

    train_rows = observation.get["rows"] * (folds - 1) // folds
    concurrency = _max_concurrent_folds(
        train_rows, vectorizer.dimensions + len(NUMERIC_FEATURES), cache_bytes(spark)
    )
    fold_dfs = run_concurrently(
        spark, *[partial(predict_fold, fold) for fold in fold_ids], at_once=concurrency
    )
    predictions = write_table(
        reduce(lambda acc, df: acc.union(df), fold_dfs), out_dir, "fold_predictions"
    )

    def evaluate_fold(fold: int) -> tuple[float, float | None]:
        scored = predictions.filter(col("fold") == fold)
        return (
            summarise_metrics(scored).first()["accuracy"],
            Curves(scored).area().first()["auc"],
        )

    accuracies, aucs = zip(
        *run_concurrently(spark, *[partial(evaluate_fold, fold) for fold in fold_ids])
    )
    write_metrics(
        spark,
        out_dir,
        "cross_validation",
        accuracy=_spread(accuracies),
        roc_auc=_spread(aucs),
    )
    return predictions


def _spread(by_fold: tuple[float | None, ...]) -> dict:
    """Summarise a per-fold metric. The mean and standard deviation skip ``None``, the ROC AUC of a single-class fold."""
    non_null = [value for value in by_fold if value is not None]
    mean, std = (
        (statistics.fmean(non_null), statistics.pstdev(non_null))
        if non_null
        else (None, None)
    )
    return {"by_fold": by_fold, "mean": mean, "std": std}
