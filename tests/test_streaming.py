"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import os
import random
import time
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from billsieve.exports.sql import CLEAN_LINES
from billsieve.ledger.integrity import find_integrity_violations
from billsieve.model.classifier import LossModel, model_folder
from billsieve.model.jobs import score_ledger_lines
from billsieve.operators.joins import prefilter
from billsieve.sources.table_set import TableSet
from billsieve.sources.tables import stream_table
from billsieve.streaming import jobs
from billsieve.streaming.document_ledger import DocumentLedger
from billsieve.streaming.documents import CurrentLines, DailyLoss
from billsieve.streaming.ledger import DuplicateAlerts, StarSchemaLoader
from billsieve.streaming.lookups import LookupAnswers
from billsieve.streaming.replies import ReplyStatus
from billsieve.streaming.scoring import LineScoring
from billsieve.streaming.sql import DUPLICATE_INVOICE_ALERTS
from tests import awkward, by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def deliver(spark, source, tmp_path, out_dir, settings):
    """Feed a table to a job in three randomly ordered batches, one per run, then rerun it with no new input.

    Each batch file is a month older than the previous one, simulating a backfill that preserves modification times.
    """
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    input_dir = str(tmp_path / "inbox")

    def run_in_batches(job, table, *static_tables):
        for name in static_tables:
            write_rows(input_dir, name, read_rows(source, name))
        rows, results = read_rows(source, table), []
        random.Random(5).shuffle(rows)
        for part in range(3):
            write_rows(input_dir, table, rows[part::3], part)
            os.utime(
                f"{input_dir}/{table}.parquet/part-{part}.parquet",
                (0, time.time() - part * 30 * 86_400),
            )
            results.append(collect_rows(job(spark, input_dir, out_dir)))
        commits = sorted(Path(out_dir).glob("*/_commits/*.json"))
        assert_same_rows(job(spark, input_dir, out_dir), results[-1])
        assert sorted(Path(out_dir).glob("*/_commits/*.json")) == commits
        return results

    return run_in_batches


def stored(spark, folder, stream_cls, name):
    return collect_rows(TableSet(spark, folder, stream_cls.schemas).read(name))


def versions(folder):
    rows_by_version = group_rows(
        read_rows(folder, "invoice_files"), "file_name", "modified_at"
    )
    return [
        rows[0] for (name, _), rows in rows_by_version.items() if name.endswith(".json")
    ]


def daily_loss(folder):
    audits = []
    for version in versions(folder):
        if (document := by_hand.parse_json_object(version["content"])) is not None:
            totals = by_hand.section(document, "totals")
            subtotal, discount, taxes, total, *itemised_taxes = (
                by_hand.parse_unsigned_amount(by_hand.to_raw_text(value)) or 0
                for value in (
                    *map(totals.get, by_hand.TOTAL_FIELDS),
                    *by_hand.section(totals, "taxes").values(),
                )
            )
            discrepancy_cents = round(
                (subtotal - discount + (taxes + sum(itemised_taxes))) * 100
            ) - round(total * 100)
            audits.append(
                {"day": version["modified_at"].date(), "gap": discrepancy_cents}
            )
    for day, rows in group_rows(audits, "day").items():
        discrepancies = [row["gap"] for row in rows]
        yield {
            "day": day,
            "documents": len(discrepancies),
            "wrong_documents": len(discrepancies) - discrepancies.count(0),
            "loss_cents": sum(
                max(discrepancy_cents, 0) for discrepancy_cents in discrepancies
            ),
        }


def test_upsert_keeps_only_lines_of_latest_file_version(
    spark, source, deliver, out_dir
):
    result = deliver(jobs.stream_invoice_file_upsert, "invoice_files")[-1]
    latest_versions = by_hand.get_latest_versions(versions(source))
    lines = (
        line | latest_versions[line["file_name"]]
        for line in by_hand.flatten(versions(source))
    )
    expected = [{name: line[name] for name in result[0]} for line in lines]
    assert_same_rows(result, expected)

    stream_dir = f"{out_dir}/current_lines"
    malformed = [
        version
        for version in versions(source)
        if by_hand.parse_json_object(version["content"]) is None
    ]
    assert_same_rows(stored(spark, stream_dir, CurrentLines, "quarantine"), malformed)
    CurrentLines(spark, stream_dir).compact()
    assert_same_rows(stored(spark, stream_dir, CurrentLines, "lines"), expected)


def test_daily_loss_counts_each_version_once_by_utc_day(source, deliver):
    assert_same_rows(
        deliver(jobs.stream_daily_loss, "invoice_files")[-1], daily_loss(source)
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch, committed
):
    for part in range(3):
        write_rows(tmp_path, "invoice_files", awkward.INVOICE_FILES[part::3], part)
    stream_df = stream_table(spark, str(tmp_path), "invoice_files", files_per_batch=1)
    original_record = TableSet._record

    def crash_in_second_batch(tables, contents, batch_id):
        if committed or batch_id != 1:
            original_record(tables, contents, batch_id)
        if batch_id == 1:
            raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="machine lost"):
        patch.setattr(TableSet, "_record", crash_in_second_batch)
        DailyLoss(spark, out_dir).catch_up(stream_df)
    assert_same_rows(
        DailyLoss(spark, out_dir).catch_up(stream_df).current("daily"),
        daily_loss(awkward_dir),
    )


def test_reply_statuses_are_counted_per_day(spark, source, deliver, out_dir):
    files = [
        {
            "file_name": row["file_name"],
            "day": row["modified_at"].date(),
            "status": by_hand.parse_reply(row)[0],
        }
        for row in read_rows(source, "raw_texts")
        if row["file_name"].endswith(".json")
    ]
    files_by_day = group_rows(files, "day")
    expected = [
        {
            "day": day,
            "status": status,
            "files": len(rows),
            "share": len(rows) / len(files_by_day[day]),
        }
        for (day, status), rows in group_rows(files, "day", "status").items()
    ]
    assert_same_rows(deliver(jobs.stream_reply_status, "raw_texts")[-1], expected)
    for table, statuses in {
        "documents": ("processed", "partial"),
        "quarantine": ("bad_json",),
    }.items():
        stored_names = [
            row["file_name"]
            for row in stored(spark, f"{out_dir}/reply_status", ReplyStatus, table)
        ]
        assert sorted(stored_names) == sorted(
            file["file_name"] for file in files if file["status"] in statuses
        )


def test_star_schema_keeps_stable_ids_and_uses_lowest_row_no_attributes(
    spark, source, deliver, out_dir
):
    results = deliver(jobs.stream_star_load, "flat_lines")
    invoices = {row["invoice_number"]: row for row in results[-1]}
    assert all(
        invoices[row["invoice_number"]]["invoice_id"] == row["invoice_id"]
        for rows in results
        for row in rows
    )

    stream = StarSchemaLoader(spark, f"{out_dir}/star_load")
    vendors = {row["name"]: row for row in collect_rows(stream.current("vendors"))}
    customers = {
        (row["name"], row["address"]): row
        for row in collect_rows(stream.current("customers"))
    }
    lines = sorted(
        run_sql(CLEAN_LINES, source).to_pylist(), key=lambda line: line["row_no"]
    )
    assert {name: row["gstin"] for name, row in vendors.items()} == {
        name: rows[0]["vendor_gstin"]
        for name, rows in group_rows(lines, "vendor_name").items()
    }
    assert set(customers) == set(group_rows(lines, "buyer_name", "buyer_address"))
    for table, id_column in (
        (vendors, "vendor_id"),
        (customers, "customer_id"),
        (invoices, "invoice_id"),
    ):
        assert sorted(row[id_column] for row in table.values()) == list(
            range(1, len(table) + 1)
        )

    expected = [
        {
            "invoice_number": invoice_number,
            "invoice_id": invoices[invoice_number]["invoice_id"],
            "vendor_id": vendors[first_line["vendor_name"]]["vendor_id"],
            "customer_id": customers[
                first_line["buyer_name"], first_line["buyer_address"]
            ]["customer_id"],
            "file_name": first_line["file_name"],
            "vendor_name": first_line["vendor_name"],
            "customer_name": first_line["buyer_name"],
            "customer_address": first_line["buyer_address"],
            "total_amount": first_line["totals_total_amount"],
            "line_count": 1 + len(other_lines),
        }
        for invoice_number, (first_line, *other_lines) in group_rows(
            lines, "invoice_number"
        ).items()
    ]
    assert_same_rows(results[-1], expected)


def test_document_ledger_matches_full_load(spark, source, deliver, out_dir):
    id_columns = ("invoice_id", "vendor_id", "customer_id")
    results = deliver(jobs.stream_documents_to_ledger, "invoice_files")
    expected = by_hand.build_stored_invoices(read_rows(source, "invoice_files"))
    columns = [name for name in expected[0] if name not in id_columns]
    assert_same_rows(
        *(
            [{name: row[name] for name in columns} for row in rows]
            for rows in (results[-1], expected)
        )
    )

    history = [row for result in results for row in result]
    for name, key in zip(
        id_columns,
        (["invoice_number"], ["vendor_name"], ["customer_name", "customer_address"]),
    ):
        assert (
            len(group_rows(history, name))
            == len(group_rows(history, *key))
            == len(group_rows(history, name, *key))
        )
    assert (
        collect_rows(
            find_integrity_violations(
                DocumentLedger(spark, f"{out_dir}/document_ledger").ledger()
            )
        )
        == []
    )


def test_small_batch_avoids_full_table_scan(spark, tmp_path, out_dir, events):
    key_exprs = [
        f"md5(string(id)) AS {name}"
        for name in ("invoice_number", "vendor_name", "buyer_name")
    ]
    spark.range(240_000).selectExpr("id AS row_no", *key_exprs).write.parquet(
        str(tmp_path / "flat_lines.parquet")
    )
    stream = StarSchemaLoader(spark, out_dir).catch_up_with(str(tmp_path), "flat_lines")
    events("")
    write_rows(
        tmp_path,
        "flat_lines",
        [{"row_no": -1, "invoice_number": "7", "vendor_name": "8", "buyer_name": "9"}],
    )
    stream.catch_up_with(str(tmp_path), "flat_lines")
    records_read = sum(
        task["Task Metrics"]["Input Metrics"]["Records Read"]
        for task in events('"Input Metrics"')
    )
    assert 0 < records_read < 3 * 240_000 / 5
    assert stream.tables.next_id("invoices") == 240_002


def test_streaming_alerts_match_batch_result(source, deliver):
    result = deliver(
        jobs.stream_duplicate_invoice_alerts, "flat_lines", "ledger_invoices"
    )[-1]
    assert_same_rows(result, run_sql(DUPLICATE_INVOICE_ALERTS, source).to_pylist())


def test_late_arriving_first_rows_retract_and_reissue_alert(spark, tmp_path, out_dir):
    write_rows(tmp_path, "ledger_invoices", [])
    for part, (row_no, file_name) in enumerate(
        [(8, "a"), (9, "b"), (2, "b"), (1, "c")]
    ):
        write_rows(
            tmp_path,
            "flat_lines",
            [{"row_no": row_no, "file_name": file_name, "invoice_number": "7"}],
            part,
        )
        assert_matches_sql(
            jobs.stream_duplicate_invoice_alerts(spark, str(tmp_path), out_dir),
            DUPLICATE_INVOICE_ALERTS,
            tmp_path,
        )
        if part == 2:
            DuplicateAlerts(spark, f"{out_dir}/duplicate_alerts", None).compact()


def test_each_request_is_answered_once_and_counted_by_utc_hour(
    spark, source, deliver, out_dir
):
    tables = "lookup_requests", "invoice_files", "scored_lines"
    answers = list(
        by_hand.lookup_answers(*(read_rows(source, name) for name in tables))
    )
    with_hour = (
        row | {"hour": row["requested_at"].replace(minute=0, second=0, microsecond=0)}
        for row in answers
    )
    expected = [
        {
            "hour": hour.timestamp(),
            "status": status,
            "requests": len(rows),
            "flagged": Counter(row["predicted_label"] for row in rows)["not_correct"],
        }
        for (hour, status), rows in group_rows(with_hour, "hour", "status").items()
    ]
    result = deliver(jobs.stream_lookup_answers, *tables)[-1]
    assert_same_rows(
        [row | {"hour": row["hour"].timestamp()} for row in result], expected
    )
    stored_answers = stored(
        spark, f"{out_dir}/lookup_answers", LookupAnswers, "answers"
    )
    assert sorted(row["request_id"] for row in stored_answers) == sorted(
        answer["request_id"] for answer in answers
    )


def test_streaming_scores_match_batch_scores(spark, source, deliver, trained, out_dir):
    model_dir = model_folder(trained.folder)
    result = deliver(
        partial(jobs.stream_line_scoring, model_dir=model_dir),
        "ledger_lines",
        "ledger_invoices",
    )[-1]
    batch_predictions = collect_rows(
        score_ledger_lines(spark, source, model_dir=model_dir)
    )
    assert_same_rows(
        stored(spark, f"{out_dir}/line_scoring", LineScoring, "predictions"),
        batch_predictions,
    )
    expected = []
    for invoice_id, rows in group_rows(batch_predictions, "invoice_id").items():
        scores = [row["pred_prob"] for row in rows]
        flags = {
            "flagged_lines": sum(score <= 0.5 for score in scores),
            "needs_review": min(scores) <= 0.5,
        }
        expected.append(
            {
                "invoice_id": invoice_id,
                "line_count": len(rows),
                "min_pred_prob": min(scores),
            }
            | flags
        )
    assert_same_rows(result, expected)


def test_retraining_does_not_change_streaming_scores(spark, trained, tmp_path, out_dir):
    model = LossModel.load(spark, model_folder(trained.folder))
    model_dir = str(tmp_path / "model")
    write_rows(
        tmp_path,
        "ledger_invoices",
        [{"invoice_id": 1, "subtotal": 5.0, "total_amount": 5.0}],
    )
    for part in range(2):
        replace(model, intercept=-3.0 * part).save(spark, model_dir)
        write_rows(
            tmp_path, "ledger_lines", [{"line_item_id": part, "invoice_id": 1}], part
        )
        flags_df = jobs.stream_line_scoring(
            spark, str(tmp_path), out_dir, model_dir=model_dir, pass_mark=1.0 - part
        )
    first, second = stored(spark, f"{out_dir}/line_scoring", LineScoring, "predictions")
    assert (
        first["pred_prob"] == second["pred_prob"]
        and flags_df.first()["flagged_lines"] == 2
    )


def test_restart_reuses_model_from_first_run(spark, awkward_dir, out_dir):
    first_result = collect_rows(jobs.stream_line_scoring(spark, awkward_dir, out_dir))
    model_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(model_folder(out_dir)).rglob("*")
    }
    assert_same_rows(
        jobs.stream_line_scoring(spark, awkward_dir, out_dir), first_result
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(model_folder(out_dir)).rglob("*")
    } == model_mtimes


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_invoice_file_upsert,
        jobs.stream_daily_loss,
        jobs.stream_reply_status,
        jobs.stream_star_load,
        jobs.stream_lookup_answers,
        jobs.stream_documents_to_ledger,
    ],
)
def test_empty_input_returns_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_alerts_are_unchanged_when_join_keys_exceed_broadcast_limit(
    source, deliver, monkeypatch
):
    monkeypatch.setattr(
        "billsieve.streaming.ledger.prefilter", partial(prefilter, limit_bytes=0)
    )
    result = deliver(
        jobs.stream_duplicate_invoice_alerts, "flat_lines", "ledger_invoices"
    )[-1]
    assert_same_rows(result, run_sql(DUPLICATE_INVOICE_ALERTS, source).to_pylist())
