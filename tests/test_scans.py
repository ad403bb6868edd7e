"""Tests for scan sampling, cataloguing, OCR and extraction, using stub engines and models and synthetic invoices."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import length

from billsieve.documents.jobs import flatten_invoice_files
from billsieve.documents.template import COLUMN_PREFIXES, TEMPLATE
from billsieve.scans import jobs, sampling
from billsieve.scans.catalog import INPUT_KINDS
from billsieve.scans.extraction import parse_line_items, parse_parties
from billsieve.scans.ocr import EXTRACTION_PROMPT, recognise_files, save_raw_texts
from billsieve.scans.sql import SCAN_FILE_CATALOG
from billsieve.sources.files import read_metrics
from billsieve.sources.folders import list_scan_folders
from billsieve.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    group_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_rows,
    written,
)


@pytest.fixture
def images(spark, tmp_path):
    rows = [
        {
            "image_id": i * 7,
            "dataset_split": "test" if i % 5 == 0 else "train",
            "image": [None, b"", b"same", b"%d" % i][i % 4],
        }
        for i in range(5_123)
    ]
    write_rows(tmp_path, "scan_images", rows)
    return {row["image_id"]: row for row in rows}


def test_samples_one_percent_of_training_scans_into_two_folders(
    spark, images, tmp_path, out_dir
):
    sampled = collect_rows(jobs.sample_scans_to_folders(spark, str(tmp_path), out_dir))
    assert sorted(row["position"] for row in sampled) == list(range(40))
    assert len(group_rows(sampled, "image_id")) == 40
    for row in sampled:
        source_row = images[row["image_id"]]
        assert source_row["dataset_split"] == "train" and bool(source_row["image"]) == (
            row["folder"] is not None
        )
    counts = Counter(row["folder"] for row in sampled)
    assert counts["pdfs"] == (40 - counts[None]) // 2
    expected = {
        "read": 4_098,
        "drawn": 40,
        "png": counts["png"],
        "pdfs": counts["pdfs"],
        "unsaved": counts[None],
    }
    assert read_metrics(spark, out_dir, "local_scans") == expected
    pdf_rows = collect_rows(
        spark.read.parquet(str(written(out_dir, "local_scans") / "folder=pdfs"))
    )
    assert len(pdf_rows) == counts["pdfs"] and all(
        row["image"] == images[row["image_id"]]["image"] for row in pdf_rows
    )


def test_uploads_test_scans_with_sequential_keys(spark, images, tmp_path, out_dir):
    sampled = collect_rows(jobs.sample_scans_to_store(spark, str(tmp_path), out_dir))
    assert sorted((row["position"], row["path"]) for row in sampled) == [
        (position, f"png/test_{position}.png") for position in range(10)
    ]
    uploads = {
        row["path"]: images[row["image_id"]]["image"]
        for row in sampled
        if images[row["image_id"]]["image"]
    }
    assert {row["path"] for row in sampled if row["uploaded"]} == set(uploads)
    assert {
        row["path"]: row["image"] for row in read_rows(out_dir, "stored_scans")
    } == uploads
    assert read_metrics(spark, out_dir, "stored_scans") == {
        "read": 1_025,
        "drawn": 10,
        "uploaded": len(uploads),
    }


def test_sample_depends_on_seed_not_partitioning(
    spark, images, tmp_path, like_a_cluster
):
    images_df = read_table(spark, str(tmp_path), "scan_images")
    baseline = collect_rows(
        sampling.save_sample_to_folders(images_df, str(tmp_path / "a"))
    )
    assert_same_rows(
        sampling.save_sample_to_folders(
            images_df.repartition(7, "image"), str(tmp_path / "b")
        ),
        baseline,
    )
    reseeded_df, _ = sampling.sample_scans(images_df, "train", seed=1)
    assert set(group_rows(collect_rows(reseeded_df), "image_id")) != set(
        group_rows(baseline, "image_id")
    )


def test_samples_one_scan_from_small_split_and_none_from_empty_split(
    spark, awkward_dir, empty_dir
):
    assert [
        (row["position"], row["folder"])
        for row in collect_rows(jobs.sample_scans_to_folders(spark, awkward_dir))
    ] == [(0, None)]
    assert [
        row["uploaded"]
        for row in collect_rows(jobs.sample_scans_to_store(spark, awkward_dir))
    ] == [True]
    assert jobs.sample_scans_to_folders(spark, empty_dir).isEmpty()
    assert jobs.sample_scans_to_store(spark, empty_dir).isEmpty()


def test_catalog_lists_files_on_disk(spark, tmp_path):
    for path in (
        "data/raw/png/a b.PNG",
        "data/raw/png/a b.png",
        "data/raw/pdfs/c.pdf",
        "notes.txt",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"abc")
    catalog_df = jobs.scan_file_catalog(
        spark, str(tmp_path), store_dir=str(tmp_path / "missing")
    )
    assert sorted(
        catalog_df.select(
            "path", "kind", "output_name", "inputs_with_name", "size_bytes"
        ).collect()
    ) == [
        ("data/raw/pdfs/c.pdf", "local_pdf", None, None, 3),
        ("data/raw/png/a b.PNG", "local_png", "a b.json", 2, 3),
        ("data/raw/png/a b.png", "local_png", "a b.json", 2, 3),
        ("notes.txt", "ignored", None, None, 3),
    ]


def test_ocr_engine_reads_files_on_disk(spark, tmp_path, out_dir):
    contents = {
        "local/data/raw/png/1.png": b"one",
        "local/data/raw/png/2.png": b"\xff",
        "local/data/raw/pdfs/3.pdf": b"skipped",
        "store/pdfs/deep/4.pdf": b"two\nlines",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    listing_df = list_scan_folders(
        spark, str(tmp_path / "local"), str(tmp_path / "store")
    )
    scans_df = recognise_files(
        listing_df, lambda: lambda images: [image.decode() for image in images], out_dir
    )
    texts_df = save_raw_texts(scans_df, out_dir).select("file_name", "invoice_text")
    assert dict(texts_df.collect()) == {"1.json": "one", "4.json": "two\nlines\n"}
    assert read_metrics(spark, out_dir, "ocr_texts") == {
        "images": 3,
        "read": 2,
        "set_aside": 1,
    }


def test_unreadable_images_are_quarantined(spark, images, tmp_path, out_dir):
    def load_engine():
        return lambda batch: [
            " " if int(image) < 100 else f"page {int(image)}" for image in batch
        ]

    for row in collect_rows(
        jobs.ocr_scan_images(spark, str(tmp_path), out_dir, ocr_engine=load_engine)
    ):
        image = images.pop(row["image_id"])["image"]
        if not image or image == b"same":
            assert (row["status"], row["ocr_text"]) == (
                "unreadable" if image else "no_image",
                None,
            )
        else:
            assert (row["status"], row["ocr_text"]) == (
                ("blank", " ") if int(image) < 100 else ("read", f"page {int(image)}")
            )
    assert not images
    assert (written(out_dir, "ocr_texts") / "status=unreadable").is_dir()


def test_each_output_uses_text_of_highest_priority_scan(spark, data_dir, out_dir):
    scans = group_rows(read_rows(data_dir, "scan_files"), "origin", "path")
    catalog = run_sql(SCAN_FILE_CATALOG, data_dir).to_pylist()
    inputs = [row for row in catalog if row["output_name"]]
    expected = []
    for name, candidates in group_rows(inputs, "output_name").items():
        selected = max(
            candidates, key=lambda row: (INPUT_KINDS.index(row["kind"]), row["path"])
        )
        (scan,) = scans[selected["origin"], selected["path"]]
        lines = [
            block["text"]
            for block in scan["ocr_blocks"] or []
            if block and block["block_type"] == "LINE"
        ]
        text = (
            "".join(f"{line}\n" for line in lines if line is not None)
            if selected["kind"] == "store_pdf"
            else scan["ocr_text"] or ""
        )
        expected.append(
            {
                "file_name": name,
                "path": scan["path"],
                "invoice_text": text,
                "raw_text": EXTRACTION_PROMPT % text,
            }
        )

    assert_same_rows(jobs.scans_to_raw_text(spark, data_dir, out_dir), expected)
    skipped_count = sum(row["kind"] == "local_pdf" for row in catalog)
    assert read_metrics(spark, out_dir, "raw_texts") == {
        "found": len(inputs),
        "skipped_local_pdfs": skipped_count,
        "saved": len(expected),
        "failed": 0,
    }


def test_rerun_with_model_overwrites_records(spark, awkward_dir, out_dir):
    saved_count = jobs.scans_to_raw_text(spark, awkward_dir, out_dir).count()
    jobs.scans_to_raw_text(
        spark,
        awkward_dir,
        out_dir,
        language_model=lambda: lambda prompts: ["倉庫"] * len(prompts),
    )
    lines = [
        line
        for file in written(out_dir, "raw_texts.json").glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert len(lines) == saved_count
    assert all(
        "倉庫" in line and json.loads(line)["raw_text"] == "倉庫" for line in lines
    )


def test_model_failure_is_recorded_in_error_column(spark, awkward_dir, out_dir):
    saved_df = save_raw_texts(
        read_table(spark, awkward_dir, "scan_files"),
        out_dir,
        lambda: lambda prompts: 1 / 0,
    )
    assert set(saved_df.select("raw_text", "error").collect()) == {
        (None, "ZeroDivisionError: division by zero")
    }


VENDOR_BLOCK = (
    "Oak & Elm, Inc.\n12 Mill Lane\nNorthby, QA 10001\nEmail: pay@oak.example\n"
)
TITLE_BLOCK = "TAX INVOICE\nInvoice No. 77\nDate: 01-Mar-2024\n"
BUYER_BLOCK = "Bill to : Ann Örn\n3 Quay Row\nSouthby, QB 20002\nTel: (555) 010-0000\n"
TABLE_BLOCK = (
    "Item | Qty | Price | Amount\nBank stamps | 1 | 2.00 | 2.00\nTotal: 2.00\n"
)
FOOTER_BLOCK = "Bank: Fir Bank\n9 Vault Way\nNote: Part delivery;\nthe rest follows.\nTerms:30 days,\tnet.\n"


@pytest.mark.parametrize(
    "text",
    [
        "\n".join([TITLE_BLOCK, VENDOR_BLOCK, BUYER_BLOCK, TABLE_BLOCK, FOOTER_BLOCK]),
        "".join([VENDOR_BLOCK, TITLE_BLOCK, BUYER_BLOCK, TABLE_BLOCK, FOOTER_BLOCK])
        + "\f",
        "\n".join(
            [
                TITLE_BLOCK,
                BUYER_BLOCK.replace(" : ", ":\n"),
                f"Sold by: {VENDOR_BLOCK}",
                FOOTER_BLOCK,
                TABLE_BLOCK,
            ]
        ),
        "".join([TITLE_BLOCK, VENDOR_BLOCK, BUYER_BLOCK, TABLE_BLOCK, FOOTER_BLOCK])
        .replace("INVOICE", "INVOIE")
        .replace("Bill to", "‘Blll to")
        .replace("Note:", "Notc:")
        .replace("Lane", "Lane |")
        .replace("Tel: ", "Tel")
        .replace("Terms:", "Terms"),
    ],
    ids=["title first", "no blank lines", "labelled vendor", "misread labels"],
)
def test_extracts_parties_across_layouts(spark, tmp_path, text):
    write_rows(
        tmp_path, "scan_files", [{"origin": "local", "path": "1.png", "ocr_text": text}]
    )
    assert jobs.extract_parties(spark, str(tmp_path)).drop(
        "origin", "path"
    ).first().asDict() == {
        "vendor_name": "Oak & Elm, Inc.",
        "vendor_address": "12 Mill Lane, Northby, QA 10001",
        "buyer_name": "Ann Örn",
        "buyer_address": "3 Quay Row, Southby, QB 20002",
        "bank_name": "Fir Bank",
        "bank_address": "9 Vault Way",
        "notes": "Part delivery; the rest follows.",
        "terms": "30 days, net.",
    }


def test_vendor_names_are_not_parsed_as_labels_titles_or_addresses(spark, tmp_path):
    names = [
        "Clear Voice Ltd",
        "3 Rivers Supply",
        "Bank Street Books",
        "Client Services Inc",
        "Invoice Paper Mill",
    ]
    layouts = [
        [TITLE_BLOCK, VENDOR_BLOCK, BUYER_BLOCK, TABLE_BLOCK, FOOTER_BLOCK],
        [
            VENDOR_BLOCK,
            TITLE_BLOCK,
            BUYER_BLOCK.replace(" :", ""),
            TABLE_BLOCK,
            "Bank Fir Bank",
        ],
    ]
    pages = [
        (name, "\n".join(layout).replace("Oak & Elm, Inc.", name))
        for name in names
        for layout in layouts
    ]
    write_rows(
        tmp_path,
        "scan_files",
        [{"path": name, "ocr_text": page} for name, page in pages],
    )
    for row in collect_rows(jobs.extract_parties(spark, str(tmp_path))):
        actual = (
            row["vendor_name"],
            row["vendor_address"],
            row["buyer_name"],
            row["bank_name"],
        )
        assert actual == (
            row["path"],
            "12 Mill Lane, Northby, QA 10001",
            "Ann Örn",
            "Fir Bank",
        )


def test_extract_parties_returns_one_row_per_scan_with_ocr_output(spark, data_dir):
    readable_scans = [
        row
        for row in read_rows(data_dir, "scan_files")
        if (row["ocr_text"], row["ocr_blocks"]) != (None, None)
    ]
    assert sorted(
        (row["origin"], row["path"])
        for row in collect_rows(jobs.extract_parties(spark, data_dir))
    ) == sorted(group_rows(readable_scans, "origin", "path"))


def test_most_extracted_parties_match_known_vendors_and_buyers(spark, large_dir):
    known_vendors = {
        by_hand.clean_text(row["name"])
        for row in read_rows(large_dir, "ledger_vendors")
    }
    known_vendors |= {
        by_hand.clean_text(row["vendor_name"])
        for row in read_rows(large_dir, "flat_lines")
    }
    scans_df = read_table(spark, large_dir, "scan_files").filter(
        length("ocr_text") > 100
    )
    parties = collect_rows(parse_parties(scans_df))
    assert sum(
        row["vendor_name"] in known_vendors - {None} for row in parties
    ) > 0.85 * len(parties)
    known_buyers = {
        by_hand.clean_text(row["name"])
        for row in read_rows(large_dir, "ledger_customers")
    }
    known_buyers |= {
        by_hand.clean_text(row["buyer_name"])
        for row in read_rows(large_dir, "flat_lines")
    }
    buyers = [row["buyer_name"] for row in parties if row["buyer_name"]]
    assert len(buyers) > 0.85 * len(parties) and sum(
        name in known_buyers for name in buyers
    ) > 0.75 * len(buyers)


def test_regex_extracted_documents_flatten_to_parsed_line_items(
    spark, data_dir, out_dir
):
    documents = collect_rows(jobs.scans_to_invoice_json(spark, data_dir, out_dir))
    texts_df = jobs.scans_to_raw_text(spark, data_dir).selectExpr(
        "'' AS origin", "file_name AS path", "invoice_text AS ocr_text"
    )
    expected_df = (
        parse_line_items(texts_df)
        .withColumnRenamed("path", "file_name")
        .drop("origin", "line_no")
    )
    assert len(documents) == texts_df.count()
    assert_same_rows(
        flatten_invoice_files(spark, out_dir).select(expected_df.columns), expected_df
    )


def test_document_is_consistent_only_if_items_and_totals_reconcile(spark, tmp_path):
    page = "\n".join(
        [
            TITLE_BLOCK,
            VENDOR_BLOCK,
            BUYER_BLOCK,
            TABLE_BLOCK + "Subtotal: 2.00",
            FOOTER_BLOCK,
        ]
    )
    page = page.replace("Vault Way", "Vault Way\nEastby, QC 30003").replace(
        "Tel:", "Email: ann@orn.example\nTel:"
    )
    texts = {
        "whole": page,
        "lost item": page.replace("| 1 |", ""),
        "wrong total": page.replace("Total: 2", "Total: 3"),
    }
    texts["no number"] = page.replace("Invoice No. 77", "")
    write_rows(
        tmp_path,
        "scan_files",
        [
            {"origin": "store", "path": f"png/{name}.png", "ocr_text": texts[name]}
            for name in texts
        ],
    )
    consistent_rows = collect_rows(
        jobs.scans_to_invoice_json(spark, str(tmp_path)).filter("is_consistent")
    )
    (incomplete,), (complete,) = (
        group_rows(consistent_rows, "is_complete")[flag] for flag in (False, True)
    )
    document = json.loads(complete["content"])
    fields = by_hand.leaves(document)
    assert incomplete["file_name"] == "no number.json" and list(document) == list(
        TEMPLATE
    )
    assert all(
        set(document[section]) >= set(TEMPLATE[section]) for section in COLUMN_PREFIXES
    )
    contacts = [fields[f"buyer_{kind}"] for kind in ("email", "phone", "website")]
    assert contacts == ["ann@orn.example", "(555) 010-0000", None]
    assert list(document["bank_info"].values()) == [
        "Fir Bank",
        "9 Vault Way",
        "Eastby",
        "QC",
        "30003",
        None,
    ]
    assert (
        complete["file_name"],
        fields["invoice_number"],
        fields["invoice_date"],
    ) == ("whole.json", "77", "2024-03-01")
    assert (
        fields["buyer_name"],
        fields["bank_name"],
        fields["totals_total_amount"],
    ) == ("Ann Örn", "Fir Bank", 2.0)
