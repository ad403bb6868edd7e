"""Schema definitions for all input tables, keyed by table name."""

from __future__ import annotations


def _columns_ddl(data_type: str, *names: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


LINE_NUMERIC_FIELDS = ("quantity", "unit_price", "amount")
INVOICE_TOTALS = ("subtotal", "discount", "taxes", "total_amount")
FLAT_TOTALS = tuple(f"totals_{name}" for name in INVOICE_TOTALS)
BUYER_FIELDS = (
    "buyer_name",
    "buyer_address",
    "buyer_email",
    "buyer_phone",
    "buyer_website",
)
BANK_FIELDS = (
    "bank_name",
    "bank_address",
    "bank_city",
    "bank_state",
    "bank_zip",
    "bank_country",
)

FLAT_HEADER = (
    "invoice_number",
    "invoice_date",
    "due_date",
    "vendor_name",
    "vendor_address",
    "vendor_gstin",
    *BUYER_FIELDS,
    *FLAT_TOTALS,
    *BANK_FIELDS,
    "notes",
    "terms",
)
"""Invoice-level fields repeated on every line item in a flat (denormalised) table."""

_LABELLED_LINE_SCHEMA = (
    "line_item_id bigint, file_name string, invoice_number string, description string, "
    f"{_columns_ddl('double', *LINE_NUMERIC_FIELDS, *INVOICE_TOTALS)}, saving_loss double"
)

SCHEMAS = {
    "scan_images": "image_id bigint, dataset_split string, image binary",
    "scan_files": (
        "path string, origin string, size_bytes bigint, modified_at timestamp, ocr_text string, "
        "ocr_blocks array<struct<block_type: string, page: int, text: string>>"
    ),
    "raw_texts": "file_name string, modified_at timestamp, raw_text string, reply string",
    "invoice_files": "file_name string, modified_at timestamp, content string",
    "flat_lines": f"row_no bigint, {_columns_ddl('string', 'file_name', *FLAT_HEADER, 'description', *LINE_NUMERIC_FIELDS)}",
    "ledger_vendors": "vendor_id bigint, name string, address string, gstin string",
    "ledger_customers": "customer_id bigint, name string, address string, email string, phone string, website string",
    "ledger_invoices": (
        "invoice_id bigint, file_name string, invoice_number string, invoice_date string, due_date string, "
        f"vendor_id bigint, customer_id bigint, {_columns_ddl('double', *INVOICE_TOTALS)}, "
        f"{_columns_ddl('string', *BANK_FIELDS, 'notes', 'terms')}"
    ),
    "ledger_lines": f"line_item_id bigint, invoice_id bigint, description string, {_columns_ddl('double', *LINE_NUMERIC_FIELDS)}",
    "training_lines": _LABELLED_LINE_SCHEMA,
    "scored_lines": f"{_LABELLED_LINE_SCHEMA}, label_num int, pred_num int, pred_prob double",
    "lookup_requests": "request_id bigint, requested_at timestamp, requested_name string",
}
