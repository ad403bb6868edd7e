"""Jobs that prepare labelled lines (``training_lines``), train on them and score the ledger.

``text_model`` replaces the built-in description vectorizer with a user-supplied model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.audit.totals import prepare_invoice_totals, join_lines_to_invoices
from billsieve.ledger.store import read_ledger_tables
from billsieve.model import scaling, text_vectors
from billsieve.model.classifier import (
    DECISION_THRESHOLD,
    LossModel,
    resolve_or_train_model,
    train_and_save,
)
from billsieve.model.features import FeaturePipeline
from billsieve.model.folds import cross_validate
from billsieve.model.sentence_model import load_sentence_model
from billsieve.model.split import assign_splits, filter_split, save_splits
from billsieve.model.text_vectors import HashedWords, TextModel
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.session import output_folder
from billsieve.sources.tables import read_table, write_table
from billsieve.sources.versions import new_version


def _read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_lines")


def group_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an 80/10/10 train/val/test split of the lines, grouped by invoice file."""
    splits = save_splits(
        _read_labelled_lines(spark, data_dir), output_folder(spark, out_dir)
    )
    return splits.select("line_item_id", "file_name", "label_num", "split")


def scaler_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and write scaling statistics for the numeric features; ``Scaler.from_statistics`` loads the table."""
    statistics = scaling.feature_statistics(_read_labelled_lines(spark, data_dir))
    return write_table(statistics, output_folder(spark, out_dir), "scaler_statistics")


def scale_ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the ledger's lines with the statistics of the labelled lines."""
    scaled = scaling.Scaler.fit(_read_labelled_lines(spark, data_dir)).standardised()
    lines, invoices = read_ledger_tables(spark, data_dir, "lines", "invoices")
    z_columns = [value.alias(f"z_{name}") for name, value in scaled.items()]
    return join_lines_to_invoices(lines, prepare_invoice_totals(invoices)).select(
        "line_item_id", *z_columns
    )


def description_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Embed each distinct description and save the settings needed to reproduce the vectors."""
    vectorizer = text_model or HashedWords()
    with new_version(
        spark, f"{output_folder(spark, out_dir)}/text_settings"
    ) as version_dir:
        text_vectors.save_settings(spark, vectorizer, version_dir)
    return text_vectors.embed_descriptions(
        _read_labelled_lines(spark, data_dir), vectorizer
    )


def pretrained_description_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sentence_model_dir: str,
) -> DataFrame:
    """Embed each distinct description with a pretrained ONNX sentence model and write the result."""
    out_dir = output_folder(spark, out_dir)
    embedded = description_vectors(
        spark,
        data_dir,
        out_dir,
        text_model=load_sentence_model(spark, sentence_model_dir),
    )
    return write_table(embedded, out_dir, "description_embeddings")


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Write the features and labels of each split, with the scaler fitted on the train split only."""
    out_dir = output_folder(spark, out_dir)
    splits, _ = assign_splits(_read_labelled_lines(spark, data_dir))
    pipeline = FeaturePipeline.fit(filter_split(splits, "train"), text_model)
    with new_version(spark, f"{out_dir}/feature_settings") as version_dir:
        pipeline.save(spark, version_dir)
    rows = pipeline.add_to(ensure_parallelism(splits)).select(
        "line_item_id", "file_name", "split", "label_num", "features"
    )
    return write_table(rows, out_dir, "features", apart_by="split")


def train_loss_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Split the lines, train and save the classifier, and return its predictions for all splits."""
    model, splits = train_and_save(
        _read_labelled_lines(spark, data_dir), output_folder(spark, out_dir), text_model
    )
    scored = model.score(ensure_parallelism(splits))
    return scored.select(
        "line_item_id", "file_name", "split", "label_num", "pred_num", "pred_prob"
    )


def validation_loss_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Train the classifier and return the train and validation log loss per boosting round."""
    model, splits = train_and_save(
        _read_labelled_lines(spark, data_dir), output_folder(spark, out_dir), text_model
    )
    return model.loss_curve(
        ensure_parallelism(splits), "train", "val"
    ).withColumnRenamed("trees", "round")


def cross_validate_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Run five-fold cross-validation grouped by invoice file and report how the metrics vary across folds."""
    return cross_validate(
        _read_labelled_lines(spark, data_dir), output_folder(spark, out_dir), text_model
    )


def score_ledger_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    text_model: TextModel | None = None,
    pass_mark: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write a saved model's prediction for every ledger line; ledger data is never used for fitting.

    A line is approved if its score exceeds the ``pass_mark`` threshold; use ``approval_threshold_sweep`` to tune it.
    """
    out_dir = output_folder(spark, out_dir)
    model = LossModel.load(
        spark,
        resolve_or_train_model(spark, data_dir, out_dir, model_dir, text_model),
        text_model,
    )
    lines, invoices = read_ledger_tables(spark, data_dir, "lines", "invoices")
    scored = model.score(
        join_lines_to_invoices(lines, prepare_invoice_totals(invoices)), pass_mark
    )
    predictions = scored.select("line_item_id", "invoice_id", "pred_prob", "pred_label")
    return write_table(predictions, out_dir, "line_predictions")
