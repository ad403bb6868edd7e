"""Tests for validating, flattening and profiling invoice documents."""

import json
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import lit, unhex

from billsieve.documents import jobs
from billsieve.documents.template import COLUMN_PREFIXES, LEAF_PATHS, TEMPLATE
from billsieve.functions.strict_json import (
    JSON_TYPE,
    RAW_JSON,
    TEXT,
    parse_object,
    record,
)
from billsieve.sources.files import read_metrics
from tests import awkward, by_hand
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    write_rows,
    written,
)


@pytest.fixture
def deliveries(data_dir):
    return read_rows(data_dir, "invoice_files")


def compute_expected_file_statuses(deliveries):
    for name, rows in group_rows(deliveries, "file_name").items():
        document = by_hand.parse_latest_documents(rows).get(name)
        base_row = {"file_name": name, "versions": len(group_rows(rows, "modified_at"))}
        if document is None:
            status = "unreadable" if name.endswith(".json") else "ignored"
            yield base_row | {
                "status": status,
                "line_count": None,
                "missing_fields": None,
            }
        else:
            line_count = len(by_hand.items(document))
            missing_count = sum(
                leaf in (None, "") for leaf in by_hand.leaves(document).values()
            )
            yield base_row | {
                "status": "ok" if line_count else "no_lines",
                "line_count": line_count,
                "missing_fields": missing_count,
            }


def iter_section_fields(deliveries):
    for name, document in by_hand.parse_latest_documents(deliveries).items():
        for section in document:
            for field, value in by_hand.section(document, section).items():
                yield name, section, field, value


def test_template_has_22_leaf_fields():
    assert len(LEAF_PATHS) == 22


def test_flatten_quarantines_unreadable_files_and_records_metrics(
    spark, data_dir, deliveries, out_dir
):
    expected = list(by_hand.flatten(deliveries))
    assert_same_rows(jobs.flatten_invoice_files(spark, data_dir, out_dir), expected)

    status_counts = Counter(
        row["status"] for row in compute_expected_file_statuses(deliveries)
    )
    unreadable_files = {
        row["file_name"]
        for row in compute_expected_file_statuses(deliveries)
        if row["status"] == "unreadable"
    }
    assert {
        row["file_name"] for row in read_rows(out_dir, "unreadable_files")
    } == unreadable_files
    assert read_metrics(spark, out_dir, "flat_items") == {
        "files": status_counts.total() - status_counts["ignored"],
        "unreadable": status_counts["unreadable"],
        "without_items": status_counts["no_lines"],
        "line_items": len(expected),
    }


def test_flatten_rerun_overwrites_table(spark, sample_dir, awkward_dir, out_dir):
    jobs.flatten_invoice_files(spark, sample_dir, out_dir)
    assert_same_rows(
        jobs.flatten_invoice_files(spark, awkward_dir, out_dir),
        by_hand.flatten(awkward.INVOICE_FILES),
    )


def test_flatten_reads_documents_from_directory(spark, tmp_path, out_dir):
    folder = tmp_path / "invoice_files"
    (folder / "archive").mkdir(parents=True)
    texts = {
        "reçu 1 (copy).json": json.dumps(json.loads(awkward.JSON_TEXTS[6]), indent=4),
        "2.json": "{",
        "3.txt": "{}",
    }
    for name, text in texts.items():
        (folder / name).write_text(text, "utf-8")
    (folder / "latin.json").write_bytes(b'{"notes": "\xe9"}')
    shutil.copy(folder / "reçu 1 (copy).json", folder / "archive" / "old.json")

    expected = by_hand.flatten(
        [
            {"file_name": name, "modified_at": 0, "content": text}
            for name, text in texts.items()
        ]
    )
    assert_same_rows(
        jobs.flatten_invoice_files(spark, str(tmp_path), out_dir), expected
    )
    quarantined = {
        row["file_name"]: row["content"]
        for row in read_rows(out_dir, "unreadable_files")
    }
    assert quarantined == {"2.json": "{", "latin.json": None}


def test_directory_with_hidden_and_empty_files_matches_table_input(spark, tmp_path):
    texts = dict.fromkeys(
        ("a.json", "_b.json", ".c.json", "%41 [d]*.json"), awkward.JSON_TEXTS[6]
    ) | {"e.json": ""}
    files_dir = tmp_path / "a 100% folder"
    table_dir = tmp_path / "table"
    (files_dir / "invoice_files").mkdir(parents=True)
    for name, text in texts.items():
        (files_dir / "invoice_files" / name).write_text(text, "utf-8")
    write_rows(
        table_dir,
        "invoice_files",
        [{"file_name": n, "modified_at": 0, "content": texts[n]} for n in texts],
    )
    paths = str(files_dir), str(table_dir)
    assert_same_rows(*(jobs.flatten_invoice_files(spark, path, path) for path in paths))
    assert_same_rows(*(jobs.ingest_counters(spark, path) for path in paths))
    assert read_metrics(spark, paths[0], "flat_items") == read_metrics(
        spark, paths[1], "flat_items"
    )
    assert [
        (row["file_name"], row["content"])
        for row in read_rows(files_dir, "unreadable_files")
    ] == [("e.json", "")]


def test_validation_assigns_status_to_every_file(spark, data_dir, deliveries):
    assert_same_rows(
        jobs.validate_invoice_files(spark, data_dir),
        compute_expected_file_statuses(deliveries),
    )


def test_unreadable_files_are_quarantined_with_raw_content(spark, awkward_dir, out_dir):
    jobs.validate_invoice_files(spark, awkward_dir, out_dir)
    table_dir = written(out_dir, "judged_files")
    quarantined = group_rows(
        collect_rows(spark.read.parquet(str(table_dir / "shelf=quarantined"))),
        "file_name",
    )
    assert quarantined["spoilt.json"][0]["content"] == "{"
    assert set(
        group_rows(
            collect_rows(spark.read.parquet(str(table_dir / "shelf=accepted"))),
            "status",
        )
    ) == {"ok", "no_lines"}


def test_ingest_counters_account_for_every_delivery(spark, data_dir, deliveries):
    file_statuses = list(compute_expected_file_statuses(deliveries))
    status_counts = Counter(row["status"] for row in file_statuses)
    version_count = sum(row["versions"] for row in file_statuses)
    line_counts = [row["line_count"] or 0 for row in file_statuses]
    expected = {
        "deliveries": len(deliveries),
        "repeated": len(deliveries) - version_count,
        "superseded": version_count - len(file_statuses),
        "ignored": status_counts["ignored"],
        "unreadable": status_counts["unreadable"],
        "without_lines": status_counts["no_lines"],
        "loaded": status_counts["ok"],
        "line_items": sum(line_counts),
        "max_line_items": max(line_counts, default=0),
    }
    assert_same_rows(jobs.ingest_counters(spark, data_dir), [expected])


def test_flat_columns_are_profiled_by_type(spark, data_dir, deliveries):
    counts_by_column = {}
    for _, section, field, value in iter_section_fields(deliveries):
        if section in COLUMN_PREFIXES:
            initial_counts = dict.fromkeys(
                (
                    "documents",
                    "nulls",
                    "empty_strings",
                    "strings",
                    "numbers",
                    "booleans",
                    "nested",
                ),
                0,
            )
            counts = counts_by_column.setdefault(
                COLUMN_PREFIXES[section] + field, initial_counts
            )
            type_key = (
                "nested"
                if isinstance(value, list | dict)
                else f"{by_hand.kind(value)}s"
            )
            counts["empty_strings" if value == "" else type_key] += 1
            counts["documents"] += 1
    assert_same_rows(
        jobs.discover_flat_columns(spark, data_dir),
        [{"column_name": name} | counts for name, counts in counts_by_column.items()],
    )


def test_fields_outside_template_are_preserved(spark, data_dir, deliveries):
    expected = [
        {
            "file_name": name,
            "section": section,
            "field": field,
            "json_type": by_hand.kind(value),
            "text_value": (
                by_hand.to_raw_text(value) if isinstance(value, str | bool) else None
            ),
            "number_value": (
                float(value.written) if isinstance(value, by_hand.JsonNumber) else None
            ),
        }
        for name, section, field, value in iter_section_fields(deliveries)
        if section not in COLUMN_PREFIXES or field not in TEMPLATE[section]
    ]
    assert_same_rows(jobs.extra_document_fields(spark, data_dir), expected)


def test_itemised_taxes_are_aggregated_by_name(spark, data_dir, deliveries):
    taxes = [
        {"tax_name": name, "amount": by_hand.parse_amount_and_remainder(value)[0]}
        for document in by_hand.parse_latest_documents(deliveries).values()
        for name, value in by_hand.section(
            by_hand.section(document, "totals"), "taxes"
        ).items()
    ]
    expected = []
    for name, rows in group_rows(taxes, "tax_name").items():
        amounts = [row["amount"] for row in rows if row["amount"] is not None]
        counts = {"invoices": len(rows), "unparsed": len(rows) - len(amounts)}
        expected.append(
            {"tax_name": name, "tax_sum": sum(amounts) if amounts else None} | counts
        )
    assert_same_rows(jobs.tax_breakdown_totals(spark, data_dir), expected)


def test_pathological_json_does_not_affect_other_rows(spark):
    texts = [
        r'{"a": "📦 \ud800 \\ud800"}',
        '{"a": ' + "[" * 100_000 + "]" * 100_000 + "}",
        '{"a": -0.10E+1}',
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    invalid_utf8 = spark.range(1).select(
        unhex(lit("7b2261223a22e9227d")).cast("string")
    )
    parsed = df.union(invalid_utf8).select(parse_object("text", record(a=TEXT))["a"])
    assert [row[0] for row in parsed.collect()] == [
        "📦 \N{REPLACEMENT CHARACTER} \\ud800",
        None,
        "-0.10E+1",
        None,
    ]


def test_raw_json_preserves_number_format_and_accented_characters(spark):
    text = lit('{ "a" : [1.50, true, null, {"\\u00e9": "\\n"}] }')
    assert (
        spark.range(1).select(parse_object(text, RAW_JSON)).first()[0]
        == '{"a":[1.50,true,null,{"é":"\\n"}]}'
    )


def test_filter_on_parsed_column_evaluates_udf_once(spark, awkward_dir):
    parsed = spark.read.parquet(f"{awkward_dir}/invoice_files.parquet").withColumn(
        "kind", parse_object("content", JSON_TYPE)
    )
    plan = (
        parsed.filter("kind IS NOT NULL")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1
