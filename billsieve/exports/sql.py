"""DuckDB reference queries for the export jobs."""

from billsieve.exports.cleaning import COLUMN_KINDS, EXPECTED_COLUMNS
from billsieve.functions.sql import (
    clean_text,
    digits_amount,
    invoice_date,
    signed_amount,
)
from billsieve.sources.schemas import FLAT_HEADER, LINE_NUMERIC_FIELDS

_TEXT_COLUMNS = ("file_name", *FLAT_HEADER, "description", *LINE_NUMERIC_FIELDS)
_CLEANERS = {
    "text": clean_text,
    "numeric": digits_amount,
    "date": invoice_date,
    None: "nullif({}, '')".format,
}
_CLEANED = {name: _CLEANERS[COLUMN_KINDS.get(name)](name) for name in _TEXT_COLUMNS}

CLEAN_LINES = f"SELECT row_no, {', '.join(f'{value} AS {name}' for name, value in _CLEANED.items())} FROM flat_lines"

LINES_AFTER_CSV = "SELECT row_no, nullif(COLUMNS(* EXCLUDE row_no), '') FROM flat_lines"

MISSING_VALUES = "\nUNION ALL\n".join(
    (
        f"""SELECT '{name}' AS column_name, '{kind}' AS kind, true AS present,
        count(*) - count(nullif({name}, '')) AS missing_before, count(*) - count({_CLEANED[name]}) AS missing_after
        FROM flat_lines"""
        if name in _CLEANED
        else f"SELECT '{name}', '{kind}', false, NULL, NULL"
    )
    for name, kind in COLUMN_KINDS.items()
)

LOSSY_NUMBER_CELLS = f"""
WITH readings AS (
    SELECT row_no, column_name, raw_text,
        {signed_amount("raw_text")} AS signed_value, {digits_amount("raw_text")} AS stripped_value
    FROM (UNPIVOT flat_lines ON {", ".join(EXPECTED_COLUMNS["numeric"])} INTO NAME column_name VALUE raw_text)
)
SELECT *,
    CASE WHEN stripped_value IS NULL THEN 'unreadable'
         WHEN contains(raw_text, '%') THEN 'percent'
         WHEN signed_value IS NULL THEN 'extra_text'
         WHEN raw_text ILIKE '%e%' THEN 'exponent'
         ELSE 'sign' END AS reason
FROM readings
WHERE raw_text <> '' AND (signed_value = stripped_value) IS NOT TRUE
"""

DUPLICATE_INVOICE_NUMBERS = f"""
WITH keyed AS (
    SELECT nullif(invoice_number, '') AS number, file_name, {clean_text("vendor_name")} AS vendor,
        first_value(file_name) OVER (PARTITION BY number ORDER BY row_no) AS kept_file
    FROM flat_lines
)
SELECT number AS invoice_number, kept_file, count(DISTINCT file_name) AS file_count,
    count(DISTINCT coalesce(vendor, '')) AS vendor_count, count(*) AS line_count,
    count(*) FILTER (file_name <> kept_file) AS foreign_lines
FROM keyed GROUP BY number, kept_file HAVING file_count > 1
"""
