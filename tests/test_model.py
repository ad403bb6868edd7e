"""Tests for dataset splits, features, training and scoring. The custom text models are test stubs."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from tokenizers import Tokenizer, models, pre_tokenizers

from billsieve.evaluation.jobs import evaluate_saved_model
from billsieve.evaluation.publishing import read_published_predictions
from billsieve.model import jobs
from billsieve.model.classifier import LossModel, model_folder
from billsieve.model.features import FeaturePipeline
from billsieve.model.folds import cross_validate
from billsieve.model.scaling import NUMERIC_FEATURES, Scaler
from billsieve.model.sentence_model import SentenceEncoder
from billsieve.model.split import assign_splits, split_sizes
from billsieve.model.text_vectors import TextModel
from billsieve.sources.files import read_metrics
from billsieve.sources.tables import read_with_inferred_schema, read_table
from tests import awkward, by_hand
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    write_rows,
)

TEXT_LENGTH_MODEL = TextModel(
    "lengths", 16, lambda: lambda texts: [[len(text), 1] * 8 for text in texts]
)


def log_loss(rows, constant_prob=None):
    scores = [
        (row["label_num"], row["pred_prob"] if constant_prob is None else constant_prob)
        for row in rows
    ]
    return -sum(math.log(prob if label else 1 - prob) for label, prob in scores) / len(
        rows
    )


@pytest.mark.parametrize(
    ("files", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (6, (4, 1, 1)),
        (51, (40, 5, 6)),
        (100, (80, 10, 10)),
    ],
)
def test_split_sizes(files, sizes):
    assert tuple(split_sizes(files).values()) == sizes


def test_every_file_is_in_exactly_one_split(spark, data_dir, out_dir):
    lines = read_rows(data_dir, "training_lines")
    result = collect_rows(jobs.group_split(spark, data_dir, out_dir))
    split_by_file = {row["file_name"]: row["split"] for row in result}
    expected = [
        {
            "line_item_id": line["line_item_id"],
            "file_name": line["file_name"],
            "label_num": int(line["saving_loss"] == 0),
            "split": split_by_file[line["file_name"]],
        }
        for line in lines
    ]
    assert_same_rows(result, expected)
    counts = read_metrics(spark, out_dir, "splits")
    assert (
        Counter(split_by_file.values())
        == Counter(split_sizes(len(split_by_file)))
        == Counter(counts["files"])
    )
    assert Counter(row["split"] for row in result) == Counter(counts["rows"])


def test_split_is_independent_of_row_order_and_partitioning(
    spark, sample_dir, like_a_cluster
):
    lines_df = read_table(spark, sample_dir, "training_lines")
    assert_same_rows(
        assign_splits(lines_df.repartition(7, "amount"))[0], assign_splits(lines_df)[0]
    )


def test_scaler_loads_from_saved_statistics(spark, awkward_dir, out_dir):
    jobs.scaler_statistics(spark, awkward_dir, out_dir)
    scaler = Scaler.from_statistics(
        read_with_inferred_schema(spark, out_dir, "scaler_statistics")
    )
    assert scaler == Scaler.fit(read_table(spark, awkward_dir, "training_lines"))
    assert scaler.scales["quantity"] == 1


def test_description_vectors_have_unit_norm(spark, data_dir):
    result = collect_rows(jobs.description_vectors(spark, data_dir))
    line_counts = Counter(
        line["description"] or "" for line in read_rows(data_dir, "training_lines")
    )
    assert sorted((row["description"], row["line_count"]) for row in result) == sorted(
        line_counts.items()
    )
    for row in result:
        has_word = any(character.isalnum() for character in row["description"])
        assert len(row["vector"]) == 64 and np.linalg.norm(
            row["vector"]
        ) == pytest.approx(float(has_word), abs=1e-3)


def test_descriptions_with_shared_words_have_higher_cosine_similarity(
    spark, sample_dir
):
    result = collect_rows(jobs.description_vectors(spark, sample_dir))
    vectors = np.array([row["vector"] for row in result])
    word_sets = [set(row["description"].lower().split()) for row in result]
    shares_word = np.array(
        [[bool(left & right) for right in word_sets] for left in word_sets]
    )
    similarities = vectors @ vectors.T
    off_diagonal = ~np.eye(len(result), dtype=bool)
    assert (
        similarities[shares_word & off_diagonal].mean()
        > similarities[~shares_word & off_diagonal].mean() + 0.1
    )


@pytest.mark.parametrize(
    "text_model", [None, TEXT_LENGTH_MODEL], ids=["hashed words", "own model"]
)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_features_combine_text_vector_and_numerics_scaled_on_train_split(
    spark, request, folder, text_model, out_dir
):
    data_dir = request.getfixturevalue(folder)
    lines_by_id = {
        line["line_item_id"]: line for line in read_rows(data_dir, "training_lines")
    }
    vectors = {
        row["description"]: row["vector"]
        for row in collect_rows(
            jobs.description_vectors(spark, data_dir, text_model=text_model)
        )
    }
    result = collect_rows(
        jobs.assemble_features(spark, data_dir, out_dir, text_model=text_model)
    )
    assert sorted(row["line_item_id"] for row in result) == sorted(lines_by_id)

    numeric_values = np.array(
        [
            [lines_by_id[row["line_item_id"]][name] for name in NUMERIC_FEATURES]
            for row in result
        ]
    )
    train = numeric_values[[row["split"] == "train" for row in result]]
    scaled = (numeric_values - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) == 0, 1, train.std(axis=0)
    )
    text_vectors = [
        vectors[lines_by_id[row["line_item_id"]]["description"] or ""] for row in result
    ]
    np.testing.assert_allclose(
        [row["features"] for row in result],
        np.hstack([text_vectors, scaled]),
        atol=1e-4,
    )

    recomputed_df = FeaturePipeline.load(
        spark, f"{out_dir}/feature_settings", text_model
    ).add_to(read_table(spark, data_dir, "training_lines"))
    assert dict(recomputed_df.select("line_item_id", "features").collect()) == {
        row["line_item_id"]: row["features"] for row in result
    }


def test_loading_pipeline_requires_text_model_used_in_training(
    spark, awkward_dir, out_dir
):
    jobs.assemble_features(spark, awkward_dir, out_dir, text_model=TEXT_LENGTH_MODEL)
    with pytest.raises(ValueError, match="needs the text model 'lengths'"):
        FeaturePipeline.load(spark, f"{out_dir}/feature_settings")


def test_vector_dimension_mismatch_fails_job(spark, awkward_dir):
    with pytest.raises(Exception, match="gave no vector of 20 values"):
        jobs.description_vectors(
            spark,
            awkward_dir,
            text_model=TextModel("short", 20, TEXT_LENGTH_MODEL.load),
        ).collect()


def test_sentence_encoder_mean_pools_over_full_text():
    embeddings = np.array([[9.0, 9.0], [1.0, 0.0], [0.0, 1.0]])
    session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [embeddings[inputs["input_ids"]]],
    )
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "nut": 1, "bolt": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert SentenceEncoder(session, tokenizer, window=4)(
        ["nut", "", "nut " * 150 + "bolt " * 50]
    ) == [
        [1, 0],
        [0, 0],
        [0.75, 0.25],
    ]


def test_classifier_beats_base_rate_on_held_out_files(spark, trained):
    splits = group_rows(trained.predictions, "split")
    base_rate = np.mean([row["label_num"] for row in splits["train"]])
    for name in ("train", "val"):
        assert log_loss(splits[name]) < log_loss(splits[name], base_rate)
    assert (
        by_hand.compute_roc_auc(
            (row["label_num"], row["pred_prob"]) for row in splits["test"]
        )
        >= 0.65
    )
    assert all(
        row["pred_num"] == (row["pred_prob"] > 0.5) for row in trained.predictions
    )
    curve = read_metrics(spark, trained.folder, "training")["val_log_loss"]
    assert len(curve) == 50 and curve[-1] == pytest.approx(log_loss(splits["val"]))


def test_saved_model_reproduces_predictions(spark, large_dir, trained, out_dir):
    (metrics,) = collect_rows(
        evaluate_saved_model(
            spark, large_dir, trained_dir=trained.folder, target=out_dir
        )
    )
    test_rows = group_rows(trained.predictions, "split")["test"]
    published_df = read_published_predictions(spark, out_dir).select(
        "line_item_id", "pred_prob"
    )
    assert dict(published_df.collect()) == {
        row["line_item_id"]: row["pred_prob"] for row in test_rows
    }
    confusion_matrix = Counter((row["label_num"], row["pred_num"]) for row in test_rows)
    assert metrics == pytest.approx(
        {
            "test_files": len(group_rows(test_rows, "file_name")),
            "test_lines": len(test_rows),
            "true_positives": confusion_matrix[1, 1],
            "false_positives": confusion_matrix[0, 1],
            "true_negatives": confusion_matrix[0, 0],
            "false_negatives": confusion_matrix[1, 0],
            "accuracy": (confusion_matrix[0, 0] + confusion_matrix[1, 1])
            / len(test_rows),
            "roc_auc": by_hand.compute_roc_auc(
                (row["label_num"], row["pred_prob"]) for row in test_rows
            ),
        }
    )
    assert set(read_metrics(spark, out_dir, "reports").values()) == {"published"}
    trees = LossModel.load(spark, model_folder(trained.folder)).trees.trees
    assert len(trees) == 50 and max(tree.depth for tree in trees) == 2


def test_ledger_lines_with_a_loss_score_lower(spark, large_dir, trained):
    invoices = {
        row["invoice_id"]: row for row in read_rows(large_dir, "ledger_invoices")
    }
    scored = collect_rows(
        jobs.score_ledger_lines(
            spark, large_dir, model_dir=model_folder(trained.folder)
        )
    )
    line_ids = [
        line["line_item_id"]
        for line in read_rows(large_dir, "ledger_lines")
        if line["invoice_id"] in invoices
    ]
    assert sorted(row["line_item_id"] for row in scored) == sorted(line_ids)

    def has_no_loss(invoice):
        subtotal, discount, taxes, total = (
            invoice[name] or 0 for name in by_hand.TOTAL_FIELDS
        )
        return total >= round((subtotal - discount + taxes) * 100) / 100

    assert (
        by_hand.compute_roc_auc(
            (has_no_loss(invoices[row["invoice_id"]]), row["pred_prob"])
            for row in scored
        )
        >= 0.65
    )


def test_loss_curve_decreases_and_is_null_for_empty_split(spark, tmp_path):
    write_rows(
        tmp_path,
        "training_lines",
        [
            line | {"file_name": str(i % 3)}
            for i, line in enumerate(awkward.SCORED_LINES)
        ],
    )
    curve = sorted(jobs.validation_loss_curve(spark, str(tmp_path)).collect())
    assert [(row[0], row.val_log_loss) for row in curve] == [
        (num_trees, None) for num_trees in range(1, 51)
    ]
    assert 0 <= curve[-1].train_log_loss < curve[0].train_log_loss


def test_loss_curve_matches_staged_predictions(spark, trained):
    model = LossModel.load(spark, model_folder(trained.folder))
    val_df = model.features.add_to(
        read_with_inferred_schema(spark, trained.folder, "splits").filter(
            "split = 'val'"
        )
    )
    scored_df = val_df.select(
        "label_num", array_to_vector("features").alias("features")
    )
    for number, tree in enumerate(model.trees.trees[:10]):
        scored_df = tree.transform(scored_df, {tree.predictionCol: f"tree_{number}"})
    labels, *margins = np.array(scored_df.drop("features").collect()).T
    log_odds = 2 * np.cumsum(
        np.array(model.trees.treeWeights[:10])[:, None] * margins, axis=0
    )
    expected = np.log1p(np.exp((1 - 2 * labels) * log_odds)).mean(axis=1)
    assert read_metrics(spark, trained.folder, "training")["val_log_loss"][
        :10
    ] == pytest.approx(expected)


def test_cross_validation_returns_out_of_fold_predictions(spark, sample_dir, out_dir):
    result_df = jobs.cross_validate_classifier(spark, sample_dir, out_dir)
    rows = collect_rows(result_df)
    lines_df = read_table(spark, sample_dir, "training_lines")
    folds = dict(sorted(group_rows(rows, "fold").items()))
    file_counts = [len(group_rows(fold, "file_name")) for fold in folds.values()]
    assert list(folds) == [1, 2, 3, 4, 5] and max(file_counts) - min(file_counts) <= 1
    assert (
        sum(file_counts) == len(group_rows(rows, "file_name"))
        and len(group_rows(rows, "line_item_id")) == lines_df.count()
    )

    folds_df = lines_df.join(
        result_df.select("line_item_id", "fold", "label_num"), "line_item_id"
    )
    expected_df = LossModel.fit(folds_df.filter("fold != 2")).score(
        folds_df.filter("fold = 2").drop("label_num", "saving_loss")
    )
    assert_same_rows(
        *(
            df.select("line_item_id", "pred_prob")
            for df in (result_df.filter("fold = 2"), expected_df)
        )
    )
    aucs = [
        by_hand.compute_roc_auc((row["label_num"], row["pred_prob"]) for row in fold)
        for fold in folds.values()
    ]
    reported = read_metrics(spark, out_dir, "cross_validation")["roc_auc"]
    assert [*reported.pop("by_fold"), *reported.values()] == pytest.approx(
        [*aucs, np.mean(aucs), np.std(aucs)]
    )


def make_labelled_lines(spark):
    """Create synthetic labelled lines with six distinct descriptions, one of which is null."""
    numeric_exprs = [
        f"double(id % {i + 2}) AS {name}" for i, name in enumerate(NUMERIC_FEATURES)
    ]
    description_expr = "concat('Nuts, size ', nullif(id % 6, 0)) AS description"
    return spark.range(24).selectExpr(
        "id AS line_item_id",
        "string(id % 8) AS file_name",
        description_expr,
        *numeric_exprs,
        "double(id % 2) AS saving_loss",
    )


def test_folds_reuse_text_vectors_and_train_sequentially_on_low_memory(
    spark, tmp_path, out_dir, monkeypatch
):
    encode_log_path = tmp_path / "asked.txt"
    original_fit = GBTClassifier.fit
    fit_events = []

    def encode_lengths(texts):
        with encode_log_path.open("a") as log:
            log.writelines(f"{text}\n" for text in texts)
        return [[len(text), 1] for text in texts]

    def spy_fit(classifier, train_df):
        fit_events.append("start")
        model = original_fit(classifier, train_df)
        fit_events.append("end")
        return model

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    monkeypatch.setattr("billsieve.model.folds.cache_bytes", lambda _: 4_000)
    result_df = cross_validate(
        make_labelled_lines(spark),
        out_dir,
        TextModel("lengths", 2, lambda: encode_lengths),
        folds=2,
    )
    assert sorted(row.line_item_id for row in result_df.collect()) == list(range(24))
    assert sorted(encode_log_path.read_text().splitlines()) == [
        "",
        *(f"Nuts, size {size}" for size in range(1, 6)),
    ]
    assert fit_events == ["start", "end"] * 2


def test_sparse_training_vectors_match_dense_features(spark):
    lines_df = make_labelled_lines(spark)
    pipeline = FeaturePipeline.fit(lines_df)
    sparse_vectors, dense_arrays = (
        dict(fn(lines_df).select("line_item_id", "features").collect())
        for fn in (pipeline.as_examples, pipeline.add_to)
    )
    assert all(isinstance(vector, SparseVector) for vector in sparse_vectors.values())
    assert {
        line_id: vector.toArray().tolist() for line_id, vector in sparse_vectors.items()
    } == dense_arrays


def test_cross_validation_rejects_fewer_files_than_folds(spark, tmp_path):
    write_rows(tmp_path, "training_lines", awkward.SCORED_LINES[:4])
    with pytest.raises(ValueError, match="5 folds need as many invoice files"):
        jobs.cross_validate_classifier(spark, str(tmp_path))


def test_classifier_beats_base_rate_with_extreme_class_imbalance(spark):
    numeric_exprs = [f"double(id % 4) AS {name}" for name in NUMERIC_FEATURES]
    train_df = spark.range(8_000).selectExpr(
        "id AS line_item_id",
        "'Nuts' AS description",
        *numeric_exprs,
        "int(id % 1000 > 0) AS label_num",
        "'train' AS split",
    )
    model = LossModel.fit(train_df)
    scored = collect_rows(model.score(train_df))
    curve = dict(model.loss_curve(train_df, "train").collect())
    assert curve[50] == pytest.approx(log_loss(scored))
    assert curve[50] < log_loss(scored, 0.999) and curve[50] < curve[1]


@pytest.mark.parametrize("loss", [0.0, 5.0])
def test_model_trained_on_single_class_predicts_that_class(spark, tmp_path, loss):
    write_rows(
        tmp_path,
        "training_lines",
        [line | {"saving_loss": loss} for line in awkward.SCORED_LINES[:2]],
    )
    metrics = evaluate_saved_model(spark, str(tmp_path)).first()
    assert (metrics.test_lines, metrics.accuracy, metrics.roc_auc) == (1, 1.0, None)


def test_empty_train_split_raises_clear_error(spark, tmp_path):
    write_rows(tmp_path, "training_lines", awkward.SCORED_LINES[:1])
    with pytest.raises(ValueError, match="no train rows"):
        jobs.train_loss_classifier(spark, str(tmp_path))
