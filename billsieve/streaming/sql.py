"""DuckDB SQL for the duplicate invoice alerts that remain active after all rows have arrived."""

DUPLICATE_INVOICE_ALERTS = """
WITH held AS (
    SELECT invoice_number, first(file_name ORDER BY invoice_id) AS held_file, true AS in_ledger
    FROM ledger_invoices GROUP BY invoice_number
), arrived AS (
    SELECT DISTINCT invoice_number, file_name,
        first_value(file_name) OVER (PARTITION BY invoice_number ORDER BY row_no) AS earliest_file
    FROM flat_lines WHERE invoice_number <> ''
)
SELECT invoice_number, file_name, if(in_ledger, 'ledger', 'stream') AS source,
    if(in_ledger, held_file, earliest_file) AS first_file
FROM arrived LEFT JOIN held USING (invoice_number)
WHERE in_ledger OR file_name <> earliest_file
"""
