"""Tests for the audit training table and loss quantiles."""

import json
import math

import pytest

from billsieve.audit import jobs
from billsieve.audit.totals import save_training_table
from billsieve.ledger.store import read_ledger
from billsieve.sources.files import read_metrics
from billsieve.streaming.jobs import stream_daily_loss
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    write_rows,
)

NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "amount",
    "subtotal",
    "discount",
    "taxes",
    "total_amount",
)


def iter_uncorrected_lines(folder):
    invoices = {row["invoice_id"]: row for row in read_rows(folder, "ledger_invoices")}
    for line in sorted(
        read_rows(folder, "ledger_lines"), key=lambda line: line["line_item_id"]
    ):
        if line["invoice_id"] in invoices:
            joined = invoices[line["invoice_id"]] | line
            row = {
                name: joined[name] or ""
                for name in ("file_name", "invoice_number", "description")
            }
            row |= {name: joined[name] or 0.0 for name in NUMERIC_COLUMNS} | {
                "line_item_id": line["line_item_id"]
            }
            yield row | {
                "corrected_total_amount": round(
                    (row["subtotal"] - row["discount"] + row["taxes"]) * 100
                )
                / 100
            }


def adds_up(row):
    return round(row["total_amount"] * 100) / 100 == row["corrected_total_amount"]


def test_corrects_exactly_three_fifths_of_files_with_wrong_totals(
    spark, data_dir, out_dir
):
    result = collect_rows(jobs.audit_training_table(spark, data_dir, out_dir))
    rows_by_file = group_rows(iter_uncorrected_lines(data_dir), "file_name")
    wrong_files = {name for name, rows in rows_by_file.items() if not adds_up(rows[0])}
    corrected_files = wrong_files & {
        row["file_name"] for row in result if row["label"] == "correct"
    }
    assert len(corrected_files) == 3 * len(wrong_files) // 5

    for name, rows in rows_by_file.items():
        for row in rows:
            row["total_amount"] = row[
                "corrected_total_amount" if name in corrected_files else "total_amount"
            ]
            row["saving_loss"] = max(
                row["corrected_total_amount"] - row["total_amount"], 0.0
            )
        label = "correct" if all(map(adds_up, rows)) else "not_correct"
        rows_by_file[name] = [
            row | {"invoice_label": label, "label": label} for row in rows
        ]
    assert_same_rows(result, [row for rows in rows_by_file.values() for row in rows])

    metrics = read_metrics(spark, out_dir, "training_lines")
    total_loss = sum(
        max(row["saving_loss"] for row in rows) for rows in rows_by_file.values()
    )
    assert (metrics["wrong_files"], metrics["corrected_files"]) == (
        len(wrong_files),
        len(corrected_files),
    )
    assert (metrics["total_loss"], metrics["mean_loss"]) == pytest.approx(
        (total_loss, total_loss / len(rows_by_file) if rows_by_file else None)
    )


def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, sample_dir, out_dir, like_a_cluster
):
    ledger = read_ledger(spark, sample_dir)
    shuffled = save_training_table(
        ledger.lines.repartition(5, "amount"), ledger.invoices.repartition(3), out_dir
    )
    assert_same_rows(shuffled, jobs.audit_training_table(spark, sample_dir))


def assert_quantiles_within_tolerance(spark, folder):
    losses_by_vendor = {}
    for row in read_rows(folder, "ledger_invoices"):
        subtotal, discount, taxes, total = (
            row[name] or 0.0 for name in NUMERIC_COLUMNS[3:]
        )
        if (
            loss := round((subtotal - discount + taxes) * 100) - round(total * 100)
        ) > 0:
            losses_by_vendor.setdefault(row["vendor_id"], []).append(loss)
    result = collect_rows(jobs.approx_loss_quantiles(spark, folder))
    assert len(result) == len(losses_by_vendor)
    for row in result:
        sorted_losses = sorted(losses_by_vendor[row["vendor_id"]])
        assert (row["loss_count"], row["max_cents"]) == (
            len(sorted_losses),
            sorted_losses[-1],
        )
        for percentile in (50, 90, 99):
            min_rank = math.floor((percentile - 0.5) / 100 * len(sorted_losses))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(sorted_losses))
            assert (
                row[f"p{percentile}_cents"]
                in sorted_losses[max(min_rank - 1, 0) : max_rank]
            )


def test_loss_quantiles_are_within_rank_tolerance(spark, data_dir):
    assert_quantiles_within_tolerance(spark, data_dir)


def test_quantiles_stay_within_tolerance_after_merging_sketches(spark, tmp_path):
    for part in range(6):
        ids = range(part * 10_000, (part + 1) * 10_000)
        write_rows(
            tmp_path,
            "ledger_invoices",
            [
                {
                    "invoice_id": invoice_id,
                    "vendor_id": invoice_id % 2,
                    "subtotal": invoice_id**1.5,
                }
                for invoice_id in ids
            ],
            part,
        )
    assert_quantiles_within_tolerance(spark, str(tmp_path))


def test_int64_cents_overflow_does_not_mask_wrong_totals(spark, tmp_path):
    totals = {1: (10.0, 1e18), 2: (1e18, 10.0), 3: (10.0, 9.0), 4: (1e18, 1e18)}
    invoices = [
        {
            "invoice_id": n,
            "file_name": str(n),
            "vendor_id": n,
            "invoice_date": f"2024-0{n}-01",
        }
        | {"subtotal": subtotal, "total_amount": total}
        for n, (subtotal, total) in totals.items()
    ]
    write_rows(tmp_path, "ledger_invoices", invoices)
    write_rows(
        tmp_path, "ledger_vendors", [{"vendor_id": n, "name": str(n)} for n in totals]
    )
    write_rows(tmp_path, "ledger_customers", [])
    amounts = [(1, 10.0), (1, 1e18), (2, 1e18), (3, 10.0)]
    write_rows(
        tmp_path,
        "ledger_lines",
        [{"invoice_id": n, "amount": amount} for n, amount in amounts],
    )
    texts = [
        json.dumps({"totals": {"subtotal": 10, "total_amount": total}})
        for total in (10**18, 9)
    ]
    write_rows(
        tmp_path,
        "invoice_files",
        [{"file_name": f"{t}.json", "modified_at": 0, "content": t} for t in texts],
    )

    def run_job(job, sort_key, *columns):
        return [
            tuple(row)
            for row in job(spark, str(tmp_path))
            .orderBy(sort_key)
            .select(*columns)
            .collect()
        ]

    metric_columns = (
        "wrong_invoices",
        "billed_cents",
        "loss_cents",
        "running_loss_cents",
    )
    expected_trend = [
        (1, None, 0, 0),
        (1, 1_000, None, None),
        (1, 900, 100, None),
        (0, None, 0, None),
    ]
    assert run_job(jobs.monthly_loss_trend, "month", *metric_columns) == expected_trend
    assert run_job(jobs.total_error_causes, "cause", "*") == [("other", 3, None, None)]
    assert run_job(jobs.vendor_loss_ranking, "vendor_name", "loss_rank") == [
        (3,),
        (1,),
        (2,),
        (3,),
    ]
    assert run_job(
        jobs.top_loss_invoices, "invoice_id", "invoice_id", "loss_cents"
    ) == [(2, None), (3, 100)]
    assert run_job(
        jobs.approx_loss_quantiles, "vendor_id", "loss_count", "max_cents"
    ) == [(1, None), (1, 100)]
    expected_statuses = [("different",), ("equal",), ("equal",), ("no_lines",)]
    assert (
        run_job(jobs.subtotal_reconciliation, "invoice_id", "status")
        == expected_statuses
    )
    assert run_job(stream_daily_loss, "day", "wrong_documents", "loss_cents") == [
        (2, 100)
    ]
