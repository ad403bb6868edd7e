"""Tests for ledger state after loads, merges and repairs, and for fuzzy grouping of vendor names."""

import random
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, to_date

from billsieve.ledger import jobs, sql
from billsieve.ledger.store import open_ledger, read_ledger
from billsieve.sources.files import read_metrics
from tests import awkward, by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    run_sql,
    sum_shuffle_bytes,
    write_rows,
)


def stored(spark, folder):
    return {
        name: collect_rows(df)
        for name, df in read_ledger(spark, folder).tables().items()
    }


def sizes(tables):
    return {name: len(rows) for name, rows in tables.items()}


def test_load_writes_four_tables_and_is_idempotent(spark, awkward_dir, out_dir):
    for _ in range(2):
        jobs.load_star_schema(spark, awkward_dir, out_dir)
    ledger = read_ledger(spark, out_dir)
    assert_matches_sql(ledger.vendors, sql.STAR_VENDORS, awkward_dir)
    assert_matches_sql(ledger.customers, sql.STAR_CUSTOMERS, awkward_dir)
    date_columns = {
        name: to_date(name, "yyyy-MM-dd") for name in ("invoice_date", "due_date")
    }
    assert_matches_sql(
        ledger.invoices.withColumns(date_columns), sql.STAR_INVOICES, awkward_dir
    )
    assert read_metrics(spark, out_dir, "ledger_load") == sizes(stored(spark, out_dir))
    assert jobs.ledger_integrity_report(spark, out_dir).isEmpty()


def test_copied_ledger_reads_from_new_location(spark, awkward_dir, out_dir, tmp_path):
    open_ledger(spark, out_dir).commit(replace=read_ledger(spark, awkward_dir).tables())
    lines_df = read_ledger(
        spark, shutil.copytree(out_dir, tmp_path / "elsewhere")
    ).lines
    assert lines_df.count() == len(awkward.LEDGER_LINES) and all(
        "/elsewhere/" in path for path in lines_df.inputFiles()
    )


def test_failed_load_leaves_all_tables_unchanged(
    spark, awkward_dir, sample_dir, out_dir
):
    jobs.load_star_schema(spark, awkward_dir, out_dir)
    before = stored(spark, out_dir)
    source = read_ledger(spark, sample_dir)
    broken = source._replace(
        lines=source.lines.withColumn("amount", raise_error("disk full").cast("double"))
    )
    with pytest.raises(Exception, match="disk full"):
        open_ledger(spark, out_dir).commit(replace=broken.tables())
    assert stored(spark, out_dir) == before


def test_commit_from_stale_writer_is_rejected(spark, awkward_dir, out_dir):
    tables = {"vendors": read_ledger(spark, awkward_dir).vendors}
    writer = open_ledger(spark, out_dir)
    stale_writer = open_ledger(spark, out_dir)
    writer.commit(append=tables)
    with pytest.raises(FileExistsError):
        stale_writer.commit(append=tables)
    assert sizes(stored(spark, out_dir)) == {
        "vendors": len(awkward.LEDGER_VENDORS),
        "customers": 0,
        "invoices": 0,
        "lines": 0,
    }


def test_merge_preserves_existing_rows_and_is_idempotent(
    spark, sample_dir, out_dir, like_a_cluster
):
    before = stored(spark, sample_dir)
    actions = collect_rows(jobs.merge_lines_into_ledger(spark, sample_dir, out_dir))
    assert_same_rows(actions, run_sql(sql.MERGED_LINES, sample_dir).to_pylist())
    after = stored(spark, out_dir)
    by_action = group_rows(actions, "action")
    assert {row["row_no"] for row in read_rows(out_dir, "skipped_lines")} == set(
        group_rows(by_action["skipped"], "row_no")
    )

    inserted = {}
    for name, key in {
        "vendors": "vendor_id",
        "customers": "customer_id",
        "invoices": "invoice_id",
        "lines": "line_item_id",
    }.items():
        old_ids = set(group_rows(before[name], key))
        assert_same_rows(
            [row for row in after[name] if row[key] in old_ids], before[name]
        )
        inserted[name] = [row for row in after[name] if row[key] not in old_ids]
        assert sorted(row[key] for row in inserted[name]) == sorted(
            set(group_rows(actions, key)) - old_ids - {None}
        )
    assert read_metrics(spark, out_dir, "ledger_merge") == sizes(inserted)
    rows_by_invoice = group_rows(actions, "invoice_id")
    for invoice in inserted["invoices"]:
        first_row = min(
            rows_by_invoice[invoice["invoice_id"]], key=lambda row: row["row_no"]
        )
        assert (invoice["vendor_id"], invoice["customer_id"]) == (
            first_row["vendor_id"],
            first_row["customer_id"],
        )

    rerun_df = jobs.merge_lines_into_ledger(spark, sample_dir, out_dir)
    assert_same_rows(
        rerun_df, [row | {"action": "skipped", "line_item_id": None} for row in actions]
    )
    assert sizes(stored(spark, out_dir)) == sizes(after)
    assert stored(spark, sample_dir) == before


def write_merge_inputs(folder, lines, **ledger_tables):
    write_rows(folder, "flat_lines", lines)
    for name in ("vendors", "customers", "invoices", "lines"):
        write_rows(folder, f"ledger_{name}", ledger_tables.get(name, []))
    return str(folder)


@pytest.mark.parametrize("field", ["description", "notes"])
def test_merge_shuffles_line_and_header_fields_once(
    spark, tmp_path, out_dir, like_a_cluster, events, field
):
    rng = random.Random(1)
    lines = [
        {"row_no": i, "invoice_number": str(i), field: rng.randbytes(5_000).hex()}
        for i in range(200)
    ]
    folder = write_merge_inputs(
        tmp_path, lines, invoices=[{"invoice_id": 1, "invoice_number": "7"}]
    )
    assert (
        jobs.merge_lines_into_ledger(spark, folder, out_dir)
        .filter("action = 'inserted'")
        .count()
        == 199
    )
    assert (
        0.5 < sum_shuffle_bytes(events) / sum(len(line[field]) for line in lines) < 1.5
    )


def test_merge_handles_null_keys_and_duplicate_row_numbers(
    spark, tmp_path, out_dir, like_a_cluster
):
    columns = "row_no", "invoice_number", "vendor_name", "description", "notes"
    rows = [
        (1, "", " ", "blank keys", " first  note "),
        (2, None, "Ash", "null number", "later note"),
        *[(3, "A", "Elm", "copied", None)] * 2,
        (4, "B", " Ash ", "shares its row", "of B"),
        (4, "held", None, "skipped", "of held"),
    ]
    folder = write_merge_inputs(
        tmp_path,
        [dict(zip(columns, row)) for row in rows],
        vendors=[
            {"vendor_id": 5},
            {"vendor_id": 3},
            {"vendor_id": 4, "name": "Unused"},
        ],
        invoices=[{"invoice_id": 9, "invoice_number": "held"}],
    )
    assert sorted(jobs.merge_lines_into_ledger(spark, folder, out_dir).collect()) == [
        (1, "inserted", 3, 1, 10, 1),
        (2, "inserted", 6, 1, 10, 2),
        (3, "inserted", 7, 1, 11, 3),
        (3, "inserted", 7, 1, 11, 4),
        (4, "inserted", 6, 1, 12, 5),
        (4, "skipped", 3, 1, 9, None),
    ]
    ledger = read_ledger(spark, out_dir)
    assert sorted(
        ledger.lines.select("line_item_id", "invoice_id", "description").collect()
    ) == [
        (1, 10, "blank keys"),
        (2, 10, "null number"),
        (3, 11, "copied"),
        (4, 11, "copied"),
        (5, 12, "shares its row"),
    ]
    assert sorted(
        ledger.invoices.select(
            "invoice_id", "invoice_number", "vendor_id", "notes"
        ).collect()
    ) == [
        (9, "held", None, None),
        (10, None, 3, "first note"),
        (11, "A", 7, None),
        (12, "B", 6, "of B"),
    ]
    assert [row["notes"] for row in read_rows(out_dir, "skipped_lines")] == ["of held"]


def test_repair_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    jobs.repair_ledger_reloads(spark, awkward_dir, first_run_dir)
    assert read_metrics(spark, first_run_dir, "ledger_repair") == {
        "vendors": 2,
        "customers": 3,
        "invoices": 2,
        "lines": 2,
    }
    jobs.repair_ledger_reloads(spark, first_run_dir, second_run_dir)
    for name, rows in stored(spark, first_run_dir).items():
        assert_same_rows(stored(spark, second_run_dir)[name], rows)


def one_slip_apart(one, other):
    shorter, longer = sorted((one.lower(), other.lower()), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def assert_spelling_groups(spark, folder):
    line_counts = Counter(
        by_hand.clean_text(row["vendor_name"])
        for row in read_rows(folder, "flat_lines")
    )
    names = (
        set(line_counts)
        | {
            by_hand.clean_text(row["name"])
            for row in read_rows(folder, "ledger_vendors")
        }
    ) - {None}
    expected = [
        {
            "name": name,
            "line_count": line_counts[name],
            "group_name": min(group, key=lambda name: (-line_counts[name], name)),
            "group_size": len(group),
        }
        for group in by_hand.connected_groups(names, one_slip_apart)
        for name in group
    ]
    assert_same_rows(jobs.vendor_spelling_groups(spark, folder), expected)


def test_spelling_groups_match_brute_force(spark, data_dir):
    assert_spelling_groups(spark, data_dir)


def test_edit_distance_counts_transposition_as_two_and_emoji_as_one(spark, tmp_path):
    names = [
        "abcd",
        "abdc",
        "x",
        "📦",
        "pqr📦st",
        "pqrst",
        "İİ",
        "ii",
        "1:23456",
        "11:2345",
        "ÉTÉ SA",
        "été sa",
    ]
    write_rows(
        tmp_path,
        "flat_lines",
        [{"row_no": i, "vendor_name": name} for i, name in enumerate(names)],
    )
    write_rows(tmp_path, "ledger_vendors", [])
    assert_spelling_groups(spark, str(tmp_path))
