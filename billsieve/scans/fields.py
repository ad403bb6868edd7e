"""Regex extraction of header fields, contacts, totals and line items from OCR text.

Every function builds column expressions over a text column, so extraction is a single pass without a shuffle.
OCR errors are not corrected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from billsieve.functions.dates import invoice_date
from billsieve.functions.money import sum_amounts
from billsieve.functions.nested import let
from billsieve.functions.text import empty_as_null, first_match, remove_substrings

_INVOICE_NUMBER = r"(?i)invoice +(?:number|no\.?|id|#) *+:? *+([a-z0-9][a-z0-9/-]*)"
_TAX_NUMBER = r"(?i)gstin *: *([a-z0-9]{15})"
_DATED_LABEL = r"(?i)(?:due *)?date *: *(?:[0-9]{1,2}-[a-z]{3}-[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})"

CONTACT_PATTERNS = {
    # Anchor at the start of a word or the end of the previous match to keep matching linear on long words.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"\+?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}",
    "website": r"https?://[A-Za-z0-9./_-]*[A-Za-z0-9/]",
}

_MONEY = r"[0-9][0-9,]*+\.[0-9]{2}"
_AMOUNT_LINE = (
    r"(?imd)^[^a-z0-9\n]*+(sub[ _]?total|discount|vat|gst|tax|total amount|total) *+(?:\([^)\n]*+\))? *+:"
    rf"[ ($)-]*+({_MONEY})"
)
_ITEM_LINE = rf"(?s)\A(?:(.*) )?([0-9]++(?:\.[0-9]++)?) ({_MONEY}) ({_MONEY})\z"


def _parse_number(text: Column) -> Column:
    return remove_substrings(text, ",").cast("double")


def header_fields(text: Column) -> dict[str, Column]:
    """Extract the first invoice number, invoice date, due date and tax number from the text."""
    date_matches = regexp_extract_all(text, lit(_DATED_LABEL), 0)

    def extract_first_date(is_due_date: bool) -> Column:
        date_match = get(
            F.filter(
                date_matches, lambda match: match.rlike(r"(?i)\Adue") == is_due_date
            ),
            0,
        )
        return let(substring_index(date_match, ":", -1), invoice_date)

    return {
        "invoice_number": first_match(text, _INVOICE_NUMBER),
        "invoice_date": extract_first_date(is_due_date=False),
        "due_date": extract_first_date(is_due_date=True),
        "gstin": first_match(text, _TAX_NUMBER),
    }


def contacts(text: Column) -> Column:
    """Return a map from 'email', 'phone' and 'website' to all their matches, in order of appearance."""
    matches = [
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in CONTACT_PATTERNS.values()
    ]
    return map_from_arrays(lit(list(CONTACT_PATTERNS)), array(*matches))


def printed_totals(text: Column) -> Column:
    """Return a struct of the first subtotal, discount and total in the text, and the sum of its tax lines."""

    def parse_amount_line(line: Column) -> Column:
        label, value = (regexp_extract(line, _AMOUNT_LINE, group) for group in (1, 2))
        return struct(label.alias("label"), _parse_number(value).alias("value"))

    def build_totals(lines: Column) -> Column:
        def get_amounts(label_pattern: str) -> Column:
            return F.filter(
                lines, lambda line: line["label"].rlike(rf"(?i)\A(?:{label_pattern})")
            )["value"]

        return struct(
            get(get_amounts("sub"), 0).alias("subtotal"),
            get(get_amounts("discount"), 0).alias("discount"),
            sum_amounts(get_amounts("vat|gst|tax")).alias("taxes"),
            get(get_amounts("total"), 0).alias("total_amount"),
        )

    return let(
        transform(regexp_extract_all(text, lit(_AMOUNT_LINE), 0), parse_amount_line),
        build_totals,
    )


def item_lines(text: Column) -> Column:
    """Parse lines ending in a quantity, unit price and amount into an array of structs with a 1-based ``line_no``."""
    normalised = regexp_replace(remove_substrings(text, "$"), r"[ |]+", " ")

    def parse_item_line(line: Column, index: Column) -> Column:
        line = trim(line)
        description, quantity, unit_price, amount = (
            regexp_extract(line, _ITEM_LINE, group) for group in range(1, 5)
        )
        item = struct(
            (index + 1).alias("line_no"),
            empty_as_null(description).alias("description"),
            _parse_number(quantity).alias("quantity"),
            _parse_number(unit_price).alias("unit_price"),
            _parse_number(amount).alias("amount"),
        )
        return when(line.rlike(_ITEM_LINE), item)

    return array_compact(transform(split(normalised, "\n"), parse_item_line))
