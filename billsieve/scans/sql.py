"""DuckDB SQL equivalents of the scan jobs."""

from billsieve.functions.sql import BILLED_CENTS, EXPECTED_CENTS, invoice_date

SCAN_FILE_CATALOG = r"""
WITH kinds AS (
    SELECT *, string_split(path, '/')[-1] AS name,
        CASE WHEN origin = 'local' AND path = 'data/raw/png/' || name AND lower(path[-4:]) = '.png' THEN 'local_png'
             WHEN origin = 'local' AND path = 'data/raw/pdfs/' || name AND lower(path[-4:]) = '.pdf' THEN 'local_pdf'
             WHEN origin = 'store' AND path LIKE 'png/%' AND lower(path[-4:]) = '.png' THEN 'store_png'
             WHEN origin = 'store' AND path LIKE 'pdfs/%' AND lower(path[-4:]) = '.pdf' THEN 'store_pdf'
             ELSE 'ignored' END AS kind,
        CASE WHEN kind NOT IN ('ignored', 'local_pdf') THEN left(name, length(name) - 4) || '.json' END AS output_name
    FROM scan_files
)
SELECT origin, path, name, kind, output_name,
    nullif(count(output_name) OVER (PARTITION BY output_name), 0) AS inputs_with_name, size_bytes
FROM kinds
"""

HEADER_FIELDS = rf"""
WITH dated AS (
    SELECT *,
        regexp_extract_all(ocr_text,
            '(?i)(due *)?date *: *([0-9]{{1,2}}-[a-z]{{3}}-[0-9]{{4}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})') AS labels
    FROM scan_files WHERE ocr_text IS NOT NULL
), firsts AS (
    SELECT *,
        split_part(list_filter(labels, lambda label: label NOT ILIKE 'due%')[1], ':', 2) AS issued,
        split_part(list_filter(labels, lambda label: label ILIKE 'due%')[1], ':', 2) AS due
    FROM dated
)
SELECT origin, path,
    nullif(regexp_extract(ocr_text, '(?i)invoice +(number|no\.?|id|#) *:? *([a-z0-9][a-z0-9/-]*)', 2), '')
        AS invoice_number,
    {invoice_date("issued")} AS invoice_date,
    {invoice_date("due")} AS due_date,
    nullif(regexp_extract(ocr_text, '(?i)gstin *: *([a-z0-9]{{15}})', 1), '') AS gstin
FROM firsts
"""

CONTACTS = r"""
WITH found AS (
    SELECT origin, path,
        regexp_extract_all(ocr_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS email,
        regexp_extract_all(ocr_text, '\+?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}') AS phone,
        regexp_extract_all(ocr_text, 'https?://[A-Za-z0-9./_-]*[A-Za-z0-9/]') AS website
    FROM scan_files
)
SELECT origin, path, kind, (generate_subscripts(matches, 1) - 1)::INT AS position, unnest(matches) AS value
FROM (UNPIVOT found ON email, phone, website INTO NAME kind VALUE matches)
"""

_TEXT_LINES = """
SELECT origin, path, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
FROM (SELECT *, string_split(ocr_text, chr(10)) AS texts FROM scan_files)
"""

PRINTED_TOTALS = rf"""
WITH amounts AS (
    SELECT *, regexp_extract(lower(line),
        '^[^a-z0-9]*(sub[ _]?total|discount|vat|gst|tax|total amount|total) *(?:\([^)]*\))? *:'
        || '[ ($)-]*([0-9][0-9,]*\.[0-9]{{2}})', ['label', 'digits']) AS hit,
        try_cast(replace(hit['digits'], ',', '') AS DOUBLE) AS value
    FROM ({_TEXT_LINES})
), totals AS (
    SELECT origin, path,
        arg_min(value, line_no) FILTER (hit.label LIKE 'sub%') AS subtotal,
        arg_min(value, line_no) FILTER (hit.label = 'discount') AS discount,
        sum(value ORDER BY line_no) FILTER (hit.label IN ('vat', 'gst', 'tax')) AS taxes,
        arg_min(value, line_no) FILTER (hit.label LIKE 'total%') AS total_amount
    FROM amounts GROUP BY origin, path
)
SELECT *, CASE WHEN subtotal + total_amount IS NOT NULL THEN {EXPECTED_CENTS} = {BILLED_CENTS} END AS adds_up
FROM totals
"""

PRINTED_LINE_ITEMS = rf"""
WITH worded AS (
    SELECT *, list_filter(string_split_regex(replace(line, '$', ''), '[ |]+'), lambda word: word <> '') AS words
    FROM ({_TEXT_LINES})
)
SELECT origin, path, line_no, nullif(array_to_string(words[1:len(words) - 3], ' '), '') AS description,
    words[-3]::DOUBLE AS quantity,
    replace(words[-2], ',', '')::DOUBLE AS unit_price,
    replace(words[-1], ',', '')::DOUBLE AS amount
FROM worded
WHERE regexp_full_match(words[-3], '[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(words[-2], '[0-9][0-9,]*\.[0-9]{{2}}')
    AND regexp_full_match(words[-1], '[0-9][0-9,]*\.[0-9]{{2}}')
"""
