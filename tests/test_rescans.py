"""Tests for grouping rescanned invoices, checked against a brute-force pairwise comparison."""

import random

import pytest

from billsieve.exports.jobs import rescanned_invoice_groups
from billsieve.exports.sql import CLEAN_LINES
from tests import by_hand
from tests.support import assert_same_rows, group_rows, run_sql, write_rows


def lower(text):
    return text and text.lower()


def compute_expected_groups(folder):
    lines = sorted(
        run_sql(CLEAN_LINES, folder).to_pylist(), key=lambda line: line["row_no"]
    )
    files = {}
    for name, rows in group_rows(lines, "file_name").items():
        items = {
            (
                lower(line["description"]),
                line["quantity"],
                line["unit_price"],
                line["amount"],
            )
            for line in rows
        }
        parties = lower(rows[0]["vendor_name"]), lower(rows[0]["buyer_name"])
        files[name] = rows[0] | {
            "parties": parties,
            "items": {item for item in items if item[2:] != (None, None)},
        }

    def are_linked(left, right):
        common = files[left]["items"] & files[right]["items"]
        return (
            left != right
            and bool(common)
            and 2 * len(common) >= len(files[left]["items"] | files[right]["items"])
        )

    for candidates in group_rows(files.values(), "parties").values():
        for group in by_hand.connected_groups(
            [file["file_name"] for file in candidates], are_linked
        ):
            for name in group if len(group) > 1 else ():
                yield {
                    "file_name": name,
                    "invoice_number": files[name]["invoice_number"],
                    "first_file": min(
                        group, key=lambda member: files[member]["row_no"]
                    ),
                    "group_size": len(group),
                    "direct_links": sum(are_linked(name, other) for other in group),
                }


@pytest.fixture
def overlapping_dir(tmp_path):
    rng, rows = random.Random(4), []
    item_pool = [
        {"description": "Nut", "amount": "1"},
        {"description": "NUT ", "amount": "$1.0"},
        {"unit_price": "1"},
    ]
    item_pool += [{"amount": str(i)} for i in range(12)] + [
        {"description": "no price", "quantity": "1"}
    ]
    for file_id in range(400):
        parties = {
            "vendor_name": rng.choice(["Oak", "OAK", None]),
            "buyer_name": rng.choice(["É", "é", "b", None]),
        }
        unique_items = [
            {"amount": f"{file_id}.{i + 1}"} for i in range(rng.choice([0, 0, 1, 2]))
        ]
        for item in rng.choices(item_pool, k=rng.randint(1, 8)) + unique_items:
            rows.append(
                {
                    "file_name": f"{file_id}.json",
                    "invoice_number": str(file_id % 7),
                    **parties,
                    **item,
                }
            )
    rng.shuffle(rows)
    write_rows(
        tmp_path,
        "flat_lines",
        [row | {"row_no": row_no} for row_no, row in enumerate(rows)],
    )
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sample_dir", "overlapping_dir", "empty_dir"])
def test_groups_match_pairwise_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        rescanned_invoice_groups(spark, data_dir), compute_expected_groups(data_dir)
    )


def test_counts_large_group_without_enumerating_pairs(spark, tmp_path):
    amounts = [
        (file_id, amount)
        for file_id in range(30_000)
        for amount in ("1", "2", f"{file_id}.5")
    ]
    rows = [
        {"row_no": n, "file_name": str(file_id), "amount": amount}
        for n, (file_id, amount) in enumerate(amounts)
    ]
    write_rows(tmp_path, "flat_lines", rows)
    groups = (
        rescanned_invoice_groups(spark, str(tmp_path))
        .groupBy("first_file", "group_size", "direct_links")
        .count()
    )
    assert groups.collect() == [("0", 30_000, 29_999, 30_000)]
