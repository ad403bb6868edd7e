"""Flatten nested, mixed-type invoice documents into a table with one row per line item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    transform,
    when,
)

from billsieve.documents.template import ITEM_FIELDS, LEAF_PATHS, build_template_shape
from billsieve.documents.versions import get_latest_documents
from billsieve.functions.money import (
    null_as_zero,
    signed_amount,
    sum_amounts,
    unparsed_amount,
)
from billsieve.functions.strict_json import (
    TEXT,
    Shape,
    array_of,
    members,
    parse_object,
    record,
    combine_shapes,
)
from billsieve.functions.text import empty_as_null
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.schemas import (
    BANK_FIELDS,
    FLAT_HEADER,
    FLAT_TOTALS,
    LINE_NUMERIC_FIELDS,
)
from billsieve.sources.tables import observe_counts, write_table

NUMERIC_FIELDS = (*FLAT_TOTALS, *LINE_NUMERIC_FIELDS)

TAXES_SHAPE = combine_shapes(single=TEXT, itemised=members(TEXT))
"""Taxes are written either as one amount or as an object of named amounts."""

_INVOICE_SHAPE = build_template_shape(
    TEXT,
    array_of(record(**dict.fromkeys(ITEM_FIELDS, TEXT))),
    vendor={"gstin": TEXT},
    totals={"taxes": TAXES_SHAPE},
    bank_info=dict.fromkeys(BANK_FIELDS, TEXT),
)


def parse_documents(documents: DataFrame, shape: Shape = _INVOICE_SHAPE) -> DataFrame:
    """Parse ``content`` into ``invoice`` (null on failure), keeping the raw content only for failed rows."""
    parsed = documents.withColumn("invoice", parse_object("content", shape))
    return parsed.withColumn("content", when(isnull("invoice"), col("content")))


def filter_unreadable_documents(parsed: DataFrame) -> DataFrame:
    """Return the files from :func:`parse_documents` that aren't a single strict JSON object, with their raw content."""
    return parsed.filter(isnull("invoice")).select(
        "file_name", "modified_at", "content"
    )


def _numeric_columns(name: str, source_column: str) -> dict[str, Column]:
    return {
        name: signed_amount(source_column),
        f"{name}_text": unparsed_amount(source_column),
    }


def _header_columns() -> dict[str, Column]:
    paths = LEAF_PATHS | {
        "vendor_gstin": "vendor.gstin",
        "totals_taxes": "totals.taxes.single",
    }
    columns = {}
    for name, path in paths.items():
        source_column = f"invoice.{path}"
        columns |= (
            _numeric_columns(name, source_column)
            if name in FLAT_TOTALS
            else {name: empty_as_null(source_column)}
        )
    for name in BANK_FIELDS:
        columns[name] = coalesce(
            columns[name], empty_as_null(f"invoice.bank_info.{name}")
        )
    itemised_taxes = sum_amounts(
        transform("invoice.totals.taxes.itemised.value", signed_amount)
    )
    return columns | {"totals_taxes": coalesce(columns["totals_taxes"], itemised_taxes)}


def flat_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode :func:`parse_documents` output to one row per line item, with invoice fields and ``extra_columns``.

    A numeric field is stored in its double column if it parses and in its ``_text`` column otherwise, so
    nothing is lost before cleaning. Itemised taxes are summed, and bank fields fall back to their prefixed
    keys (e.g. 'name' to 'bank_name'). Header fields are computed once per invoice, not per line.
    """
    headers = parsed.withColumns(_header_columns())
    items = headers.select(
        "*", posexplode("invoice.line_items").alias("position", "item")
    ).filter(isnotnull("item"))
    columns = {"description": empty_as_null("item.description")}
    for name in LINE_NUMERIC_FIELDS:
        columns |= _numeric_columns(name, f"item.{name}")
    text_columns = [f"{name}_text" for name in NUMERIC_FIELDS]
    return items.withColumns(columns).select(
        "file_name",
        "position",
        *extra_columns,
        *FLAT_HEADER,
        *ITEM_FIELDS,
        *text_columns,
    )


def save_flat_lines(deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Flatten the latest documents into the ``flat_items`` table and quarantine the unreadable ones."""
    spark = deliveries.sparkSession
    item_count = null_as_zero(array_size(array_compact("invoice.line_items")))
    parsed, observation = observe_counts(
        parse_documents(get_latest_documents(deliveries)),
        unreadable=count_if(isnull("invoice")),
        without_items=count_if(isnotnull("invoice") & (item_count == 0)),
        line_items=null_as_zero(F.sum(item_count)),
    )
    parsed = checkpoint(parsed)
    flat_items, _ = run_concurrently(
        spark,
        lambda: write_table(flat_lines(parsed), out_dir, "flat_items"),
        lambda: write_table(
            filter_unreadable_documents(parsed), out_dir, "unreadable_files"
        ),
    )
    metrics = dict(observation.get)
    write_metrics(spark, out_dir, "flat_items", files=metrics.pop("rows"), **metrics)
    return flat_items
