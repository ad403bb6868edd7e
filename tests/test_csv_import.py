"""Tests for importing CSV files from other tools. All files, including the malformed ones, are synthetic."""

import csv
import io
import logging
import random

import pytest

from billsieve.exports.jobs import import_csv_exports
from billsieve.ledger.jobs import load_star_schema
from billsieve.sources.formats import read_csv
from tests.support import assert_same_rows, read_rows, collect_rows


def to_csv_bytes(rows, line_end, prefix=""):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC).writerows(
        rows
    )
    return (prefix + buffer.getvalue()).encode()


@pytest.mark.parametrize(
    ("line_end", "start"), [("\n", ""), ("\r\n", "\N{BYTE ORDER MARK}")]
)
def test_text_round_trips_with_lf_and_crlf_line_endings(
    spark, tmp_path, line_end, start
):
    rng, tokens = random.Random(1), [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "#",
        "NA",
        "📦",
        "\x00",
    ]
    rows = [
        ("".join(rng.choices(tokens, k=row_id % 5)), "ignored", row_id)
        for row_id in range(500)
    ]
    (tmp_path / "_any name.csv").write_bytes(
        to_csv_bytes([("notes", "other", "id"), *rows], line_end, start)
    )
    result = read_csv(
        spark, str(tmp_path / "_any name.csv"), "id bigint, notes string, absent double"
    )
    assert_same_rows(
        result,
        [
            {"id": row_id, "notes": notes or None, "absent": None}
            for notes, _, row_id in rows
        ],
    )


def test_quarantines_bad_records_and_aggregates_valid_rows(
    spark, tmp_path, out_dir, caplog
):
    folder = tmp_path / "training_lines.csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes(
        b"line_item_id,amount,description\n1,2.5,NA\n2,NaN,x\n3,1\n4.0,, y \n5,1,\xe9\n"
    )
    (folder / "b.csv").write_bytes(
        b"amount,line_item_id\r\n-1e1,6\r\n1,7,surplus\r\n1,7.5\r\n"
    )
    (folder / "header.csv").write_bytes(b"amount,line_item_id\n")
    (folder / "empty.csv").touch()
    (folder / "readme.txt").write_text("About\nthese files\n")
    with caplog.at_level(logging.WARNING, "billsieve"):
        totals = {
            row["column_name"]: row
            for row in collect_rows(import_csv_exports(spark, str(tmp_path), out_dir))
        }
    column_stats = {
        name: list(totals[name].values())[2:]
        for name in ("line_item_id", "amount", "description", "taxes")
    }
    assert column_stats == {
        "line_item_id": [3, 6, 3, None, 11.0],
        "amount": [3, 6, 2, None, -7.5],
        "description": [3, 6, 2, 5, None],
        "taxes": [3, 6, 0, None, 0.0],
    }
    assert sorted(
        (row["file"], row["problem"])
        for row in read_rows(out_dir, "training_lines_rejects")
    ) == [
        ("a.csv", "bad amount"),
        ("a.csv", "bad description"),
        ("a.csv", "wrong number of fields"),
        ("b.csv", "bad line_item_id"),
        ("b.csv", "wrong number of fields"),
        ("readme.txt", "no known column"),
    ]
    assert "lack expected columns: description, discount" in caplog.text


def test_export_without_row_numbers_is_numbered_and_loadable(spark, tmp_path, out_dir):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "2.csv").write_text("file_name,invoice_number,amount\nc,1,$3\n")
    (folder / "1.csv").write_text("amount,file_name,invoice_number\n1,z,2\n2,a,1\n")
    for _ in range(2):
        import_csv_exports(spark, str(tmp_path), out_dir, flat_lines=str(folder))
    assert {
        row["row_no"]: row["file_name"] for row in read_rows(out_dir, "flat_lines")
    } == {1: "z", 2: "a", 3: "c"}
    loaded = load_star_schema(spark, out_dir).select(
        "line_item_id", "invoice_id", "amount"
    )
    assert sorted(loaded.collect()) == [(1, 1, 1.0), (2, 2, 2.0), (3, 2, 3.0)]


def test_missing_and_malformed_inputs_raise_clear_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV export"):
        import_csv_exports(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no CSV file or folder"):
        import_csv_exports(
            spark, str(tmp_path), scored_lines=str(tmp_path / "gone.csv")
        )
    (tmp_path / "bad.csv").write_text("id\nseven\n")
    with pytest.raises(Exception, match="bad id in bad.csv"):
        read_csv(spark, str(tmp_path / "bad.csv"), "id bigint").collect()
