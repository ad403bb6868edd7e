"""Tests for ingesting documents into an existing ledger in a single job, as separate steps, or as a stream."""

import json
import os
import random
import time
from datetime import UTC, datetime

import pytest

from billsieve.documents.jobs import flatten_invoice_files
from billsieve.exports.jobs import clean_flat_lines
from billsieve.ledger.jobs import load_star_schema, merge_lines_into_ledger
from billsieve.ledger.store import read_ledger
from billsieve.plans.jobs import merge_documents_into_ledger, run_database_stage
from billsieve.replies.jobs import replies_to_invoice_json
from billsieve.sources.files import read_metrics
from billsieve.streaming.document_ledger import DocumentLedger
from billsieve.streaming.jobs import (
    stream_documents_to_ledger,
    stream_invoice_file_upsert,
    stream_star_load,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    sum_shuffle_bytes,
    write_rows,
)


def compute_expected_merge_outcomes(folder):
    def make_id_allocator(table, id_column, *key_columns):
        rows = read_rows(folder, f"ledger_{table}")
        ids = {
            key: min(row[id_column] for row in group)
            for key, group in group_rows(rows, *key_columns).items()
        }
        offset = max((row[id_column] for row in rows), default=0) + 1 - len(ids)
        return lambda key: ids.setdefault(key, len(ids) + offset)

    get_vendor_id = make_id_allocator("vendors", "vendor_id", "name")
    get_invoice_id = make_id_allocator("invoices", "invoice_id", "invoice_number")
    get_customer_id = make_id_allocator("customers", "customer_id", "name", "address")
    existing_totals = {
        row["invoice_id"]: row["total_amount"]
        for row in read_rows(folder, "ledger_invoices")
    }
    next_line_id = (
        max(
            (row["line_item_id"] for row in read_rows(folder, "ledger_lines")),
            default=0,
        )
        + 1
    )
    deliveries = read_rows(folder, "invoice_files")
    totals = dict(existing_totals)
    for name, version in sorted(by_hand.get_latest_versions(deliveries).items()):
        row = dict.fromkeys(
            (
                "vendor_id",
                "customer_id",
                "invoice_id",
                "stored_total",
                "first_line_item_id",
            )
        )
        reject_reason = (
            "unreadable"
            if by_hand.parse_json_object(version["content"]) is None
            else "no_lines"
        )
        row |= {
            "file_name": name,
            "action": reject_reason if name.endswith(".json") else "ignored",
        }
        row |= {"lines_added": 0, "amount_sum": 0.0}
        for invoice, first_line in zip(
            by_hand.build_stored_invoices([version]), by_hand.flatten([version])
        ):
            invoice_id = get_invoice_id(invoice["invoice_number"])
            row |= {
                "action": "skipped",
                "vendor_id": get_vendor_id(invoice["vendor_name"]),
                "customer_id": get_customer_id(
                    (
                        invoice["customer_name"],
                        by_hand.clean_text(first_line["buyer_address"]),
                    )
                ),
                "invoice_id": invoice_id,
                "stored_total": totals.setdefault(invoice_id, invoice["total_amount"]),
            }
            if invoice_id not in existing_totals:
                row |= {
                    "action": "inserted",
                    "lines_added": invoice["line_count"],
                    "first_line_item_id": next_line_id,
                }
                row["amount_sum"], next_line_id = (
                    invoice["amount_sum"],
                    next_line_id + invoice["line_count"],
                )
        yield row


def assert_same_ledger(spark, folder, expected_folder):
    for table, expected in zip(
        read_ledger(spark, folder), read_ledger(spark, expected_folder)
    ):
        assert_same_rows(table, expected)


def test_merge_reports_outcome_for_every_file(spark, data_dir):
    assert_same_rows(
        merge_documents_into_ledger(spark, data_dir),
        compute_expected_merge_outcomes(data_dir),
    )


def test_merge_is_idempotent_and_matches_stepwise_run(
    spark, awkward_dir, tmp_path, out_dir
):
    for _ in range(2):
        merge_documents_into_ledger(spark, awkward_dir, out_dir)
    assert set(read_metrics(spark, out_dir, "ledger_merge").values()) == {0}
    assert (
        read_ledger(spark, awkward_dir)
        .lines.exceptAll(read_ledger(spark, out_dir).lines)
        .isEmpty()
    )

    stepwise_dir = tmp_path / "steps"
    flatten_invoice_files(spark, awkward_dir, str(stepwise_dir))
    for table in ("vendors", "customers", "invoices", "lines"):
        (stepwise_dir / f"ledger_{table}.parquet").symlink_to(
            f"{awkward_dir}/ledger_{table}.parquet"
        )
    merge_lines_into_ledger(spark, str(stepwise_dir), str(stepwise_dir))
    assert_same_ledger(spark, str(stepwise_dir), out_dir)


def test_chained_flatten_clean_and_load_match_single_job(
    spark, awkward_dir, tmp_path, out_dir
):
    flat_dir, clean_dir, loaded_dir = (
        str(tmp_path / step) for step in ("flat", "clean", "loaded")
    )
    flatten_invoice_files(spark, awkward_dir, flat_dir)
    clean_flat_lines(spark, flat_dir, clean_dir)
    load_star_schema(spark, clean_dir, loaded_dir)
    single_job_result = run_database_stage(spark, awkward_dir, out_dir)
    assert_same_ledger(spark, loaded_dir, out_dir)
    streamed = stream_star_load(spark, clean_dir).drop("customer_address")
    assert_same_rows(streamed, single_job_result.select(streamed.columns))


def test_stream_does_not_duplicate_rewritten_job_output(
    spark, awkward_dir, tmp_path, out_dir
):
    for _ in range(2):
        replies_to_invoice_json(spark, awkward_dir, str(tmp_path))
        streamed = collect_rows(
            stream_invoice_file_upsert(spark, str(tmp_path), out_dir).drop(
                "modified_at"
            )
        )
        assert_same_rows(
            streamed, flatten_invoice_files(spark, str(tmp_path)).select(*streamed[0])
        )


def test_file_stream_ingests_old_hidden_empty_and_rewritten_files(
    spark, tmp_path, out_dir
):
    folder = tmp_path / "invoice_files"
    folder.mkdir()

    def write_invoice(name, days_old, invoice_number=None, amounts=()):
        document = {
            "invoice_number": invoice_number,
            "line_items": [{"amount": amount} for amount in amounts],
        }
        (folder / name).write_text(
            json.dumps(document, indent=2) if invoice_number else ""
        )
        os.utime(folder / name, (0, time.time() - days_old * 86_400))

    def run_stream():
        result = stream_documents_to_ledger(spark, str(tmp_path), out_dir)
        return sorted(
            result.select(
                "invoice_number", "invoice_id", "file_name", "amount_sum"
            ).collect()
        )

    write_invoice("a.json", 2, "1", [1, 2])
    write_invoice("b.json", 2, "1", [4])
    write_invoice("c.json", 2, "2", [8])
    assert run_stream() == [("1", 1, "a.json", 7.0), ("2", 2, "c.json", 8.0)]
    DocumentLedger(spark, f"{out_dir}/document_ledger").compact()
    write_invoice("a.json", 1, "3", [16])
    write_invoice("c.json", 1)
    write_invoice("_d.json", 30, "3", [32])
    write_invoice(".e.json", 900, "4", [64])
    expected = [
        ("1", 1, "b.json", 4.0),
        ("3", 4, "_d.json", 48.0),
        ("4", 3, ".e.json", 64.0),
    ]
    assert run_stream() == expected == run_stream()
    document_ledger = DocumentLedger(spark, f"{out_dir}/document_ledger")
    assert document_ledger.tables.batch_id == 1
    assert document_ledger.current("quarantine").select(
        "file_name", "content"
    ).collect() == [("c.json", "")]


def make_invoice_file(name, day, **document):
    """Build a synthetic ``invoice_files`` row."""
    modified_at = day and datetime(2024, 1, day, tzinfo=UTC)
    return {
        "file_name": name,
        "modified_at": modified_at,
        "content": json.dumps(document),
    }


def test_stream_shuffles_header_once_raw_and_once_parsed(
    spark, tmp_path, out_dir, like_a_cluster, events
):
    rng = random.Random(1)
    items = [{"amount": 1}, {"amount": 2}]
    notes = [rng.randbytes(5_000).hex() for _ in range(200)]
    files = [
        make_invoice_file(
            f"{n}.json", 1, invoice_number=n, notes=note, line_items=items
        )
        for n, note in enumerate(notes)
    ]
    write_rows(tmp_path, "invoice_files", files)
    assert (
        len(collect_rows(stream_documents_to_ledger(spark, str(tmp_path), out_dir)))
        == 200
    )
    assert 0.5 < sum_shuffle_bytes(events) / sum(map(len, notes)) < 2.5
    stored_invoices = (
        DocumentLedger(spark, f"{out_dir}/document_ledger").ledger().invoices
    )
    assert sorted(row["notes"] for row in collect_rows(stored_invoices)) == sorted(
        notes
    )


def test_stream_handles_null_keys_duplicates_and_invalid_line_items(
    spark, tmp_path, out_dir, like_a_cluster
):
    items, vendor = [{"amount": 1}], {"name": " Ash "}
    files = [
        *[
            make_invoice_file(
                "a.json", 1, line_items=[None, "no item", {"amount": 2}, None, {}]
            )
        ]
        * 2,
        make_invoice_file("b.json", 1, invoice_number="7", line_items=items),
        make_invoice_file(
            "b.json", 2, invoice_number="", vendor=vendor, line_items=items
        ),
        make_invoice_file(
            "c.json", None, invoice_number="8", vendor=vendor, line_items=items
        ),
        make_invoice_file(
            "d.json", 1, invoice_number="9", vendor={"name": "Elm"}, line_items=[None]
        ),
        make_invoice_file("e.json", 1, invoice_number="10"),
        make_invoice_file("f.json", 1) | {"content": None},
    ]
    write_rows(tmp_path, "invoice_files", files)
    result = stream_documents_to_ledger(spark, str(tmp_path), out_dir)
    summary = result.select(
        "invoice_number", "file_name", "vendor_name", "line_count", "amount_sum"
    )
    assert summary.orderBy("file_name").collect() == [
        (None, "a.json", None, 3, 3.0),
        ("8", "c.json", "Ash", 1, 1.0),
    ]

    def read_stored_rows(name, *columns):
        return sorted(
            DocumentLedger(spark, f"{out_dir}/document_ledger")
            .tables.read(name)
            .select(*columns)
            .collect()
        )

    assert read_stored_rows("vendors", "vendor_id", "name") == [(1, None), (2, "Ash")]
    assert read_stored_rows(
        "invoices", "file_name", "invoice_id", "vendor_id", "customer_id"
    ) == [
        ("a.json", 1, 1, 1),
        ("b.json", 1, 2, 1),
        ("b.json", 2, 1, 1),
        ("c.json", 3, 2, 1),
    ]
    assert read_stored_rows("lines", "line_item_id", "invoice_id", "amount") == [
        (1, 1, 2.0),
        (2, 1, None),
        (3, 2, 1.0),
        (4, 1, 1.0),
        (5, 3, 1.0),
    ]


@pytest.mark.parametrize(
    "job", [stream_documents_to_ledger, stream_star_load, merge_documents_into_ledger]
)
def test_missing_input_raises_error(spark, tmp_path, job):
    with pytest.raises(OSError, match="invoice_files|flat_lines"):
        job(spark, str(tmp_path))
