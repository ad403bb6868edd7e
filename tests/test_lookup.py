"""Tests for invoice lookup responses."""

import csv
import json
import os.path

from billsieve.evaluation.jobs import publish_evaluation_reports
from billsieve.evaluation.publishing import AUDITED_PREDICTION_COLUMNS
from billsieve.functions.names import base_name
from billsieve.lookup.answers import ERRORS
from billsieve.lookup.jobs import lookup_invoices
from tests import awkward, by_hand, noise
from tests.support import assert_same_rows, read_rows, write_rows, written


def compute_expected_answers(folder):
    tables = (
        read_rows(folder, name)
        for name in ("lookup_requests", "invoice_files", "scored_lines")
    )
    return [
        {name: value for name, value in row.items() if name != "requested_at"}
        for row in by_hand.lookup_answers(*tables)
    ]


def test_returns_one_answer_per_request(spark, data_dir, out_dir):
    expected = compute_expected_answers(data_dir)
    assert_same_rows(lookup_invoices(spark, data_dir, out_dir), expected)

    json_lines = [
        line
        for path in written(out_dir, "answers.json").glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    records = {record["request_id"]: record for record in map(json.loads, json_lines)}
    assert len(json_lines) == len(expected)
    for row in expected:
        content = row.pop("content")
        payload = (
            {"document": json.loads(content)}
            if row["status"] == "ok"
            else {"error": ERRORS[row["status"]]}
        )
        assert (
            records[row["request_id"]]
            == {name: value for name, value in row.items() if value is not None}
            | payload
        )


def test_edge_case_requests_cover_every_status(awkward_dir):
    assert {row["status"] for row in compute_expected_answers(awkward_dir)} == {
        "ok",
        "no_file",
        "unreadable",
        "no_prediction",
    }


def test_reads_predictions_from_published_reports(
    spark, awkward_dir, tmp_path, out_dir, like_a_cluster
):
    publish_evaluation_reports(spark, awkward_dir, out_dir)
    for name in ("lookup_requests", "invoice_files"):
        write_rows(tmp_path, name, awkward.TABLES[name])
    assert_same_rows(
        lookup_invoices(spark, str(tmp_path), predictions_dir=out_dir),
        compute_expected_answers(awkward_dir),
    )


def test_reads_predictions_from_external_crlf_csv(spark, awkward_dir, tmp_path):
    with (tmp_path / "theirs.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, AUDITED_PREDICTION_COLUMNS, lineterminator="\r\n")
        writer.writeheader()
        writer.writerows(read_rows(awkward_dir, "scored_lines"))
    result_df = lookup_invoices(
        spark, awkward_dir, predictions_dir=str(tmp_path / "theirs.csv")
    )
    assert_same_rows(result_df, compute_expected_answers(awkward_dir))


def test_base_name_strips_last_extension_and_preserves_leading_dots(spark):
    names = noise.generate_random_texts([".", "a", "B", "Σ", " ", "\n", ".json"], 5)
    result_df = spark.createDataFrame(
        [(name,) for name in names], "name string"
    ).select("name", base_name("name"))
    assert dict(result_df.collect()) == {
        name: os.path.splitext(name.lower())[0] for name in names
    }
