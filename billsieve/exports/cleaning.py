"""Clean a flat table by normalising text and parsing amounts and dates."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from billsieve.functions.dates import invoice_date
from billsieve.functions.money import digits_amount
from billsieve.functions.text import clean_text, empty_as_null
from billsieve.sources.files import write_metrics
from billsieve.sources.schemas import (
    BANK_FIELDS,
    BUYER_FIELDS,
    FLAT_TOTALS,
    LINE_NUMERIC_FIELDS,
)
from billsieve.sources.tables import observe_counts, write_table

log = logging.getLogger(__name__)

# Expected input columns, grouped by kind. Identifiers such as the postal code are not normalised.
EXPECTED_COLUMNS = {
    "text": (
        "vendor_name",
        "vendor_address",
        *BUYER_FIELDS,
        "description",
        "notes",
        "terms",
        *(name for name in BANK_FIELDS if name != "bank_zip"),
        "id",
    ),
    "numeric": (*LINE_NUMERIC_FIELDS, *FLAT_TOTALS),
    "date": ("invoice_date", "due_date"),
}
COLUMN_KINDS = {
    name: kind for kind, names in EXPECTED_COLUMNS.items() for name in names
}
CLEANERS = {"text": clean_text, "numeric": digits_amount, "date": invoice_date}


def missing_columns(lines: DataFrame) -> list[str]:
    """Return the expected columns that are missing from ``lines``."""
    return [name for name in COLUMN_KINDS if name not in lines.columns]


def clean_lines(lines: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Clean each expected column present according to its kind, and convert '' to null in other string columns.

    Amounts become unsigned, since discounts are printed with or without a sign. Flattened documents are
    also accepted: each parsed amount is coalesced with its ``_text`` column into one cleaned column.
    Cleaning is idempotent. ``only`` restricts it to a subset of the columns.
    """
    dtypes, cleaned = dict(lines.dtypes), {}
    for name in dtypes if only is None else only:
        kind = COLUMN_KINDS.get(name)
        if dtypes[name] == "string":
            cleaned[name] = CLEANERS.get(kind, empty_as_null)(f"`{name}`")
        elif kind == "numeric":
            fallbacks = (
                [digits_amount(f"{name}_text")] if f"{name}_text" in dtypes else []
            )
            cleaned[name] = coalesce(F.abs(name).cast("double"), *fallbacks)
    return lines.withColumns(cleaned).drop(
        *[f"{name}_text" for name in EXPECTED_COLUMNS["numeric"] if name in cleaned]
    )


def save_clean_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the output of :func:`clean_lines` to the table ``clean_lines``, warning if expected columns are missing."""
    missing = missing_columns(lines)
    if missing:
        log.warning("Columns that cleaning expects are missing: %s", ", ".join(missing))
    cleaned, observation = observe_counts(clean_lines(lines))
    saved = write_table(cleaned, out_dir, "clean_lines")
    write_metrics(
        lines.sparkSession,
        out_dir,
        "clean_lines",
        rows=observation.get["rows"],
        missing_columns=missing,
    )
    return saved
