"""Tests for pipeline stages, resume behaviour and the CLI. The OCR engine and language model are stubbed."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from billsieve import cli
from billsieve.audit.jobs import audit_training_table
from billsieve.evaluation.sql import METRIC_SUMMARY
from billsieve.model.split import split_sizes
from billsieve.plans import jobs
from billsieve.plans.resume import run_with_resume
from billsieve.sources.files import read_metrics
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    written,
)


def test_preprocessing_stage_applies_both_prompts(spark, sample_dir, out_dir):
    def load_engine():
        return lambda images: [f"<{image.hex()}>" for image in images]

    def load_model():
        return lambda prompts: [
            json.dumps({"notes": f"<{prompt.split('<')[1].split('>')[0]}!>"})
            for prompt in prompts
        ]

    result = collect_rows(
        jobs.run_preprocessing_stage(
            spark,
            sample_dir,
            out_dir,
            ocr_engine=load_engine,
            language_model=load_model,
        )
    )
    local_scans = collect_rows(
        spark.read.parquet(str(written(out_dir, "local_scans") / "folder=png"))
    )
    images = {f"{row['position']}.json": row["image"] for row in local_scans}
    images |= {
        f"test_{row['position']}.json": row["image"]
        for row in read_rows(out_dir, "stored_scans")
    }
    assert {row["file_name"]: row["notes"] for row in result} == {
        name: f"<{image.hex()}!!>" for name, image in images.items()
    }
    assert set(group_rows(read_rows(out_dir, "invoice_files"), "file_name")) == set(
        images
    )
    assert (
        read_metrics(spark, out_dir, "raw_texts")["skipped_local_pdfs"]
        == read_metrics(spark, out_dir, "local_scans")["pdfs"]
    )


def test_database_stage_loads_documents_into_ledger(spark, data_dir, out_dir):
    expected = by_hand.build_stored_invoices(read_rows(data_dir, "invoice_files"))
    assert_same_rows(jobs.run_database_stage(spark, data_dir, out_dir), expected)
    line_count = sum(invoice["line_count"] for invoice in expected)
    step_metrics = (
        ("flat_items", "line_items"),
        ("clean_lines", "rows"),
        ("ledger_load", "lines"),
    )
    assert [
        read_metrics(spark, out_dir, step)[metric] for step, metric in step_metrics
    ] == [line_count] * 3


def test_database_stage_overwrites_previous_run(
    spark, sample_dir, awkward_dir, out_dir, like_a_cluster
):
    jobs.run_database_stage(spark, awkward_dir, out_dir)
    assert_same_rows(
        jobs.run_database_stage(spark, sample_dir, out_dir),
        by_hand.build_stored_invoices(read_rows(sample_dir, "invoice_files")),
    )


def test_model_stage_scores_only_test_split(spark, sample_dir):
    result_df = jobs.run_model_stage(spark, sample_dir)
    audit_columns = [
        "line_item_id",
        "file_name",
        "corrected_total_amount",
        "total_amount",
        "saving_loss",
    ]
    assert_same_rows(
        result_df.select(audit_columns),
        audit_training_table(spark, sample_dir).select(audit_columns),
    )
    rows = collect_rows(result_df)
    file_splits = group_rows(rows, "file_name", "split")
    assert Counter(split for _, split in file_splits) == split_sizes(
        len(group_rows(rows, "file_name"))
    )
    for row in rows:
        assert row["label_num"] == (row["saving_loss"] == 0)
        assert (
            (row["pred_prob"] is not None)
            == (row["pred_label"] is not None)
            == (row["split"] == "test")
        )


def test_lookup_answers_match_published_predictions(spark, sample_dir, out_dir):
    result = {
        row["request_id"]: row
        for row in collect_rows(
            jobs.run_documents_to_answers(spark, sample_dir, out_dir)
        )
    }
    predictions = []
    for path in written(f"{out_dir}/reports", "predictions.csv").glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            int_columns = ("line_item_id", "label_num", "pred_num")
            predictions += [
                row | {name: int(row[name]) for name in int_columns}
                for row in csv.DictReader(file)
            ]
    assert (
        len(predictions[0]) == 20
        and len(predictions) == read_metrics(spark, out_dir, "splits")["rows"]["test"]
    )

    audited_lines = {
        row["line_item_id"]: row for row in read_rows(out_dir, "training_lines")
    }
    scores = {row["line_item_id"]: float(row["pred_prob"]) for row in predictions}
    requests, invoice_files = (
        read_rows(sample_dir, name) for name in ("lookup_requests", "invoice_files")
    )
    answers = list(by_hand.lookup_answers(requests, invoice_files, predictions))
    assert len(answers) == len(result) and "ok" in group_rows(answers, "status")
    for answer in answers:
        row = result[answer["request_id"]]
        assert all(
            row[name] == answer[name]
            for name in ("file_name", "status", "actual_label", "predicted_label")
        )
        line = audited_lines[row["line_item_id"]] if answer["status"] == "ok" else {}
        assert (row["matched_file"], row["pred_prob"]) == (
            line.get("file_name"),
            scores.get(row["line_item_id"]),
        )
        assert all(
            row[name] == line.get(name)
            for name in ("corrected_total_amount", "saving_loss", "invoice_label")
        )


def test_pipeline_is_deterministic_and_skips_completed_stages(
    spark, sample_dir, tmp_path
):
    out_dir = str(tmp_path / "first")
    result = collect_rows(jobs.run_all_stages(spark, sample_dir, out_dir))
    invoices = by_hand.build_stored_invoices(
        read_rows(f"{out_dir}/extraction", "invoice_files")
    )
    assert Counter(row["split"] for row in result) == split_sizes(len(invoices))
    for row in result:
        invoice = invoices[row["invoice_id"] - 1]
        subtotal, discount, taxes, total = (
            invoice[name] or 0 for name in by_hand.TOTAL_FIELDS
        )
        corrected_total = round((subtotal - discount + taxes) * 100) / 100
        assert all(
            row[name] == invoice[name]
            for name in ("invoice_number", "file_name", "line_count")
        )
        assert (row["stored_total"], row["corrected_total_amount"]) == (
            total,
            corrected_total,
        )
        assert row["saving_loss"] in (0, max(corrected_total - total, 0))
        assert (row["mean_pred_prob"] is not None) == (row["split"] == "test")

    assert_same_rows(jobs.run_all_stages(spark, sample_dir, out_dir), result)
    assert read_metrics(spark, out_dir, "stages") == {
        "ran": [],
        "skipped": ["extraction", "database", "model"],
    }
    assert_same_rows(
        jobs.run_all_stages(spark, sample_dir, str(tmp_path / "second")), result
    )


def test_resume_runs_only_incomplete_and_stale_stages(spark, tmp_path, out_dir):
    source_path = tmp_path / "value"
    failing_stages = {"second"}
    source_path.write_text("a")

    def copy_stage(spark, data_dir, stage_dir):
        if Path(stage_dir).name in failing_stages:
            raise OSError("stage failed")
        Path(stage_dir).mkdir(parents=True, exist_ok=True)
        Path(stage_dir, "value").write_text(Path(data_dir, "value").read_text())

    def run_pipeline():
        return run_with_resume(
            spark,
            dict.fromkeys(("first", "second", "third"), copy_stage),
            str(tmp_path),
            str(source_path),
            out_dir,
        )

    with pytest.raises(OSError, match="stage failed"):
        run_pipeline()
    assert not Path(out_dir, "third").exists()
    failing_stages.clear()
    assert run_pipeline() == ["second", "third"]
    assert run_pipeline() == []
    Path(out_dir, "third", "value").write_text("tampered")
    assert run_pipeline() == ["third"]
    source_path.write_text("changed")
    assert run_pipeline() == ["first", "second", "third"]


def test_cli_runs_job_and_writes_result(spark, awkward_dir, out_dir, tmp_path):
    cli.main(
        [
            "metric_summary",
            awkward_dir,
            "--out-dir",
            out_dir,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), METRIC_SUMMARY, awkward_dir
    )
    assert Path(out_dir, "metrics_summary.json").is_dir()


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
