"""Tests for flat export cleaning, CSV round trips and cardinality estimates."""

import csv
import logging
import random

import pytest

from billsieve.exports import jobs
from billsieve.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    write_rows,
    written,
)


def test_reports_missing_columns_and_cleans_present_columns(spark, tmp_path, caplog):
    spark.createDataFrame(
        [(1, " a  b ", "$5", " x ")],
        "row_no bigint, id string, amount string, `extra.field` string",
    ).write.parquet(str(tmp_path / "flat_lines.parquet"))
    with caplog.at_level(logging.WARNING, "billsieve"):
        assert jobs.clean_flat_lines(spark, str(tmp_path)).collect() == [
            (1, "a b", 5.0, " x ")
        ]
    assert "vendor_name" in caplog.text and "due_date" in caplog.text
    by_presence = group_rows(
        collect_rows(jobs.missing_value_report(spark, str(tmp_path))), "present"
    )
    assert (
        set(group_rows(by_presence[True], "column_name")) == {"id", "amount"}
        and len(by_presence[False]) == 23
    )


@pytest.mark.parametrize("content", [None, b"not parquet"])
def test_unreadable_export_raises_clear_error(spark, tmp_path, content):
    if content:
        (tmp_path / "flat_lines.parquet").write_bytes(content)
    with pytest.raises(OSError, match="flat_lines can't be read"):
        jobs.clean_flat_lines(spark, str(tmp_path))


def test_csv_roundtrip_preserves_text_for_spark_and_stdlib_readers(
    spark, tmp_path, out_dir
):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "a",
        "📦",
        "\x85",
        "\x00",
        "\N{BYTE ORDER MARK}",
        "row_no",
    ]
    rows = [
        {"row_no": row_no}
        | {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in ("file_name", "notes", "amount")
        }
        for row_no in range(4_000)
    ]
    write_rows(tmp_path, "flat_lines", rows[:2_000])
    write_rows(
        tmp_path,
        "flat_lines",
        [*rows[2_000:], {"row_no": -1, "notes": "long " * 100_000}],
        part=1,
    )
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in read_rows(tmp_path, "flat_lines")
    ]
    assert_same_rows(
        jobs.flat_lines_csv_roundtrip(spark, str(tmp_path), out_dir), expected
    )

    csv.field_size_limit(1_000_000)
    csv_rows = []
    for path in written(out_dir, "flat_lines.csv").glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += [
                {name: value or None for name, value in row.items()}
                for row in csv.DictReader(file, strict=True)
            ]
    assert_same_rows(
        [row | {"row_no": int(row["row_no"])} for row in csv_rows], expected
    )


def assert_distinct_estimates_close(spark, folder):
    rows = collect_rows(read_table(spark, folder, "flat_lines"))
    keys = {
        "files": {row["file_name"] for row in rows},
        "invoices": {row["invoice_number"] or None for row in rows},
        "vendors": {by_hand.clean_text(row["vendor_name"]) for row in rows},
        "customers": {
            (
                by_hand.clean_text(row["buyer_name"]),
                by_hand.clean_text(row["buyer_address"]),
            )
            for row in rows
        },
    }
    estimates = jobs.approx_star_sizes(spark, folder).collect()
    assert sorted((row.entity, row.row_count) for row in estimates) == sorted(
        (entity, len(rows)) for entity in keys
    )
    for entity, estimate, _ in estimates:
        assert abs(estimate - len(keys[entity])) <= max(2, 0.05 * len(keys[entity]))


def test_distinct_estimates_are_within_tolerance(spark, data_dir):
    assert_distinct_estimates_close(spark, data_dir)


def test_distinct_estimates_are_within_tolerance_at_high_cardinality(spark, large_dir):
    assert_distinct_estimates_close(spark, large_dir)
