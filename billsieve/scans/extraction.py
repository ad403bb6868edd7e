"""Extract the fields printed on each scan into tables keyed by the scan's ``origin`` and ``path``."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from billsieve.documents.template import COLUMN_PREFIXES, TEMPLATE
from billsieve.functions.money import cents, sum_amounts, is_total_correct
from billsieve.functions.text import empty_as_null, first_match
from billsieve.operators.parallelism import prevent_aqe_coalescing
from billsieve.scans import fields
from billsieve.scans.catalog import classify_files
from billsieve.scans.ocr import select_input_texts, blocks_to_text
from billsieve.scans.parties import PARTY_FIELDS, with_parties

SCAN_KEY = ("origin", "path")

_KEY_FIELDS = ("invoice_number", "invoice_date", "vendor_name", "buyer_name")
# Matches the trailing city, state, ZIP and optional country in an address like '9 Vault Way, Northby, QA 10001, Utopia'.
_LOCALITY_PATTERN = r"(?:\A|, )([^,]++), ([A-Z]{2}) ([0-9][0-9-]++)(?:, ([^,]++))?\z"
_LOCALITY_FIELDS = ("city", "state", "zip", "country")


def _filter_has_ocr_text(scans: DataFrame) -> DataFrame:
    return scans.filter(isnotnull("ocr_text"))


def parse_headers(scans: DataFrame) -> DataFrame:
    """Extract the invoice number, invoice date, due date and tax number from each scan that has ``ocr_text``."""
    header_cols = fields.header_fields(col("ocr_text"))
    return (
        _filter_has_ocr_text(scans)
        .withColumns(header_cols)
        .select(*SCAN_KEY, *header_cols)
    )


def parse_contacts(scans: DataFrame) -> DataFrame:
    """Return one row per email address, phone number and website, with its ``position`` within its ``kind``."""
    contacts = fields.contacts(col("ocr_text"))
    by_kind = _filter_has_ocr_text(scans).select(
        *SCAN_KEY, explode(contacts).alias("kind", "found")
    )
    return by_kind.select(
        *SCAN_KEY, "kind", posexplode("found").alias("position", "value")
    )


def parse_totals(scans: DataFrame) -> DataFrame:
    """Extract the printed totals from each scan; ``adds_up`` is null unless both subtotal and total were found."""
    totals = _filter_has_ocr_text(scans).select(
        *SCAN_KEY, inline(array(fields.printed_totals(col("ocr_text"))))
    )
    return totals.withColumn(
        "adds_up",
        when(isnotnull("subtotal") & isnotnull("total_amount"), is_total_correct()),
    )


def parse_line_items(scans: DataFrame) -> DataFrame:
    """Return one row per line item in each scan's item table."""
    return _filter_has_ocr_text(scans).select(
        *SCAN_KEY, inline(fields.item_lines(col("ocr_text")))
    )


def parse_parties(scans: DataFrame) -> DataFrame:
    """Extract the vendor, buyer, bank, notes and terms from each image or PDF that has OCR output."""
    scans_with_ocr = scans.filter(isnotnull("ocr_text") | isnotnull("ocr_blocks"))
    text = coalesce("ocr_text", blocks_to_text("ocr_blocks"))
    return with_parties(scans_with_ocr, text).select(*SCAN_KEY, *PARTY_FIELDS)


def _build_section(name: str, *extra_cols: str) -> Column:
    """Build a struct for a template section from the columns with its prefix."""
    return struct(
        *[col(COLUMN_PREFIXES[name] + key).alias(key) for key in TEMPLATE[name]],
        *extra_cols,
    ).alias(name)


def build_documents(scan_files: DataFrame) -> DataFrame:
    """Build one invoice document per input using only regex extraction, in the ``invoice_files`` schema.

    Every document has all template keys, with null for missing values. ``is_consistent`` is true when the line items
    sum to the subtotal and the totals reconcile. ``is_complete`` also requires the invoice number, invoice date, vendor
    and buyer, without which a load would merge distinct invoices. Only incomplete documents need a language model.
    """
    text = col("invoice_text")
    field_cols = fields.header_fields(text) | {
        "items": fields.item_lines(text),
        "totals": fields.printed_totals(text),
    }
    extracted = with_parties(
        prevent_aqe_coalescing(select_input_texts(classify_files(scan_files))), text
    ).withColumns(field_cols)
    locality_cols = {
        f"bank_{field}": first_match("bank_address", _LOCALITY_PATTERN, group)
        for group, field in enumerate(_LOCALITY_FIELDS, 1)
    }
    extracted = extracted.withColumns(
        locality_cols
        | {
            "bank_address": empty_as_null(
                regexp_replace("bank_address", _LOCALITY_PATTERN, "")
            )
        }
    )

    sections = {name: _build_section(name) for name in ("buyer", "bank_info")} | {
        "vendor": _build_section("vendor", "gstin"),
        "line_items": transform("items", lambda item: item.dropFields("line_no")).alias(
            "line_items"
        ),
    }
    document = struct(*[sections.get(key, key) for key in TEMPLATE])
    items_match_subtotal = cents(sum_amounts(col("items.amount"))) == cents(
        col("subtotal")
    )
    is_consistent = (items_match_subtotal & is_total_correct()).eqNullSafe(True)
    return extracted.select("*", "totals.*").select(
        "file_name",
        "modified_at",
        to_json(document, {"ignoreNullFields": "false"}).alias("content"),
        array_size("items").alias("line_count"),
        is_consistent.alias("is_consistent"),
        reduce(and_, map(isnotnull, _KEY_FIELDS), is_consistent).alias("is_complete"),
    )
