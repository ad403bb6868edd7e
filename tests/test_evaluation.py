"""Tests for the approximate ROC curve and evaluation report publishing."""

import csv
import json
import random

import pytest

from billsieve.evaluation import jobs, sql
from billsieve.evaluation.publishing import publish_reports
from billsieve.sources.files import read_metrics
from billsieve.sources.tables import read_table
from tests.support import collect_rows, run_sql, write_rows, written


def read_csv_rows(folder, name):
    rows = []
    for path in written(folder, name).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def assert_sketch_matches_roc_curve(spark, folder):
    points = run_sql(sql.ROC_CURVE, folder).to_pylist()
    last_point = max(points, key=lambda point: point["point"])

    def max_tpr(fpr_limit):
        return max(
            (point["tpr"] for point in points if point["fpr"] <= fpr_limit), default=0
        )

    approx_curve = sorted(
        collect_rows(jobs.approx_roc_curve(spark, folder)),
        key=lambda row: row["fpr_pct"],
    )
    assert [
        (row["fpr_pct"], row["positives"], row["negatives"]) for row in approx_curve
    ] == [
        (fpr_pct, last_point["true_positives"], last_point["false_positives"])
        for fpr_pct in range(101)
    ]
    tprs = [row["tpr"] for row in approx_curve]
    if None in (last_point["tpr"], last_point["fpr"]):
        assert set(tprs) == {None}
    else:
        assert tprs == sorted(tprs) and tprs[-1] == 1
        for fpr_pct, tpr in enumerate(tprs):
            assert (
                max_tpr(fpr_pct / 100 - 0.005) - 0.005
                <= tpr
                <= max_tpr(fpr_pct / 100 + 0.005) + 0.005
            )


def test_approx_roc_curve_is_close_to_exact_curve(spark, data_dir):
    assert_sketch_matches_roc_curve(spark, data_dir)


@pytest.mark.parametrize(
    ("lines", "positive_share", "digits"),
    [(3, 0.5, 1), (8_000, 0.7, 9), (8_000, 0.99, 1), (9, 0, 2), (9, 1, 2)],
)
def test_approx_roc_curve_handles_ties_and_class_imbalance(
    spark, tmp_path, lines, positive_share, digits
):
    rng = random.Random(4)
    for part in range(5):
        labels = [int(rng.random() < positive_share) for _ in range(lines)]
        rows = [
            {
                "label_num": label,
                "pred_prob": round(rng.betavariate(1 + label + part, 2), digits),
            }
            for label in labels
        ]
        write_rows(tmp_path, "scored_lines", rows, part)
    assert_sketch_matches_roc_curve(spark, str(tmp_path))


def test_publishing_overwrites_existing_reports(
    spark, sample_dir, awkward_dir, out_dir
):
    jobs.publish_evaluation_reports(spark, sample_dir, out_dir)
    jobs.publish_evaluation_reports(spark, awkward_dir, out_dir)
    report_queries = {
        "predictions.csv": sql.PUBLISHED_PREDICTIONS,
        "classification_report.csv": sql.CLASSIFICATION_REPORT,
        "confusion_matrix.csv": sql.CONFUSION_MATRIX,
        "roc_curve.csv": sql.ROC_CURVE,
        "precision_recall_curve.csv": sql.PRECISION_RECALL_CURVE,
    }
    for name, query in report_queries.items():
        expected = run_sql(query, awkward_dir)
        published = read_csv_rows(out_dir, name)
        assert (len(published), list(published[0])) == (
            expected.num_rows,
            expected.column_names,
        )
    (summary_path,) = written(out_dir, "metrics_summary.json").glob("part-*")
    assert json.loads(summary_path.read_text()) == pytest.approx(
        run_sql(sql.METRIC_SUMMARY, awkward_dir).to_pylist()[0]
    )


def test_failed_report_does_not_block_other_reports(spark, awkward_dir, out_dir):
    with pytest.raises(OSError, match="predictions weren't published"):
        publish_reports(
            read_table(spark, awkward_dir, "scored_lines").drop("pred_prob"), out_dir
        )
    statuses = read_metrics(spark, out_dir, "reports")
    published = {name for name, status in statuses.items() if status == "published"}
    assert published == {"classification_report.csv", "confusion_matrix.csv"}
    assert statuses["roc_curve.csv"].startswith("failed")
    assert len(read_csv_rows(out_dir, "confusion_matrix.csv")) == 2


def test_job_fails_only_on_predictions_error_to_avoid_stale_predictions(
    spark, awkward_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("billsieve.evaluation.metrics.confusion_table", None)
    assert not jobs.publish_evaluation_reports(spark, awkward_dir, out_dir).isEmpty()
    monkeypatch.setattr("billsieve.evaluation.publishing.with_label_names", None)
    with pytest.raises(OSError, match="predictions weren't published"):
        jobs.publish_evaluation_reports(spark, awkward_dir, out_dir)


def test_false_positives_are_written_as_csv(spark, awkward_dir, out_dir):
    false_positives = collect_rows(jobs.false_positives(spark, awkward_dir, out_dir))
    assert false_positives and sorted(
        int(row["line_item_id"])
        for row in read_csv_rows(out_dir, "false_positives.csv")
    ) == sorted(row["line_item_id"] for row in false_positives)


def test_leakage_and_classification_reports_match_known_values(spark, tmp_path):
    label_pred_pairs = [(0, 0)] * 23 + [(0, 1)] * 2 + [(1, 1)] * 80
    rows = [
        {"label_num": label, "pred_num": pred, "saving_loss": 0.0 if label else 34.42}
        for label, pred in label_pred_pairs
    ]
    write_rows(tmp_path, "scored_lines", rows)
    leakage = jobs.leakage_report(spark, str(tmp_path)).first()
    assert [round(metric, 2) for metric in leakage] == [
        105,
        78.1,
        2,
        1.9,
        68.84,
        860.5,
        791.66,
        92,
    ]
    report = jobs.classification_report(spark, str(tmp_path)).collect()
    assert {
        name: [round(metric, 2) for metric in metrics] for name, *metrics in report
    } == {
        "not_correct": [1, 0.92, 0.96, 25],
        "correct": [0.98, 1, 0.99, 80],
        "macro avg": [0.99, 0.96, 0.97, 105],
        "weighted avg": [0.98, 0.98, 0.98, 105],
    }
