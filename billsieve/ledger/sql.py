"""DuckDB reference queries for the ledger jobs."""

from billsieve.exports.sql import CLEAN_LINES

# For each cleaned line, find the first row of its vendor, customer and invoice, then rank those rows to derive ids.
_FIRST_ROWS = f"""
SELECT *,
    min(row_no) OVER (PARTITION BY vendor_name) AS vendor_row,
    min(row_no) OVER (PARTITION BY buyer_name, buyer_address) AS customer_row,
    min(row_no) OVER (PARTITION BY invoice_number) AS invoice_row
FROM ({CLEAN_LINES})
"""
_NUMBERED = f"""
SELECT *,
    dense_rank() OVER (ORDER BY vendor_row) AS vendor_id,
    dense_rank() OVER (ORDER BY customer_row) AS customer_id,
    dense_rank() OVER (ORDER BY invoice_row) AS invoice_id,
    row_number() OVER (ORDER BY row_no) AS line_item_id
FROM ({_FIRST_ROWS})
"""

STAR_VENDORS = f"""
SELECT vendor_id, vendor_name AS name, vendor_address AS address, vendor_gstin AS gstin
FROM ({_NUMBERED}) WHERE row_no = vendor_row
"""

STAR_CUSTOMERS = f"""
SELECT customer_id, buyer_name AS name, buyer_address AS address, buyer_email AS email, buyer_phone AS phone,
    buyer_website AS website
FROM ({_NUMBERED}) WHERE row_no = customer_row
"""

STAR_INVOICES = f"""
SELECT invoice_id, file_name, invoice_number, invoice_date, due_date, vendor_id, customer_id,
    totals_subtotal AS subtotal, totals_discount AS discount, totals_taxes AS taxes,
    totals_total_amount AS total_amount,
    bank_name, bank_address, bank_city, bank_state, bank_zip, bank_country, notes, terms
FROM ({_NUMBERED}) WHERE row_no = invoice_row
"""

STAR_LINES = f"""
WITH numbered AS ({_NUMBERED})
SELECT line.line_item_id, line.invoice_id, head.file_name, head.vendor_id, head.customer_id,
    line.description, line.quantity, line.unit_price, line.amount
FROM numbered line JOIN numbered head ON head.row_no = line.invoice_row
"""


def _merged_id(entity: str) -> str:
    return f"""coalesce(known_{entity}, (SELECT coalesce(max({entity}_id), 0) FROM ledger_{entity}s)
        + dense_rank() OVER (PARTITION BY known_{entity} IS NULL ORDER BY {entity}_row)) AS {entity}_id"""


MERGED_LINES = f"""
WITH matched AS (
    SELECT *,
        (SELECT min(vendor_id) FROM ledger_vendors WHERE name IS NOT DISTINCT FROM vendor_name) AS known_vendor,
        (SELECT min(customer_id) FROM ledger_customers
            WHERE name IS NOT DISTINCT FROM buyer_name
                AND address IS NOT DISTINCT FROM buyer_address) AS known_customer,
        (SELECT min(invoice_id) FROM ledger_invoices held
            WHERE held.invoice_number IS NOT DISTINCT FROM line.invoice_number) AS known_invoice
    FROM ({_FIRST_ROWS}) line
)
SELECT row_no, CASE WHEN known_invoice IS NULL THEN 'inserted' ELSE 'skipped' END AS action,
    {_merged_id("vendor")}, {_merged_id("customer")}, {_merged_id("invoice")},
    CASE WHEN known_invoice IS NULL THEN (SELECT coalesce(max(line_item_id), 0) FROM ledger_lines)
        + row_number() OVER (PARTITION BY known_invoice IS NULL ORDER BY row_no) END AS line_item_id
FROM matched
"""

REPAIRED_INVOICES = """
WITH vendors AS (
    SELECT vendor_id, min(vendor_id) OVER (PARTITION BY name) AS kept_vendor FROM ledger_vendors
), customers AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY name, address) AS kept_customer FROM ledger_customers
), invoices AS (
    SELECT *, (SELECT count(*) FROM ledger_lines line WHERE line.invoice_id = invoice.invoice_id) AS line_count
    FROM ledger_invoices invoice
)
SELECT invoice_id, file_name, invoice_number,
    coalesce(kept_vendor, vendor_id) AS vendor_id, coalesce(kept_customer, customer_id) AS customer_id, line_count,
    count(*) OVER copies - 1 AS copies_removed, (sum(line_count) OVER copies - line_count)::BIGINT AS lines_removed
FROM invoices LEFT JOIN vendors USING (vendor_id) LEFT JOIN customers USING (customer_id)
WINDOW copies AS (PARTITION BY file_name, invoice_number)
QUALIFY invoice_id = min(invoice_id) OVER copies
"""

LEDGER_INTEGRITY_VIOLATIONS = """
SELECT 'line_without_invoice' AS problem, line_item_id AS row_id, NULL::BIGINT AS first_id
FROM ledger_lines ANTI JOIN ledger_invoices USING (invoice_id)
UNION ALL SELECT 'invoice_without_vendor', invoice_id, NULL
FROM ledger_invoices ANTI JOIN ledger_vendors USING (vendor_id)
UNION ALL SELECT 'invoice_without_customer', invoice_id, NULL
FROM ledger_invoices ANTI JOIN ledger_customers USING (customer_id)
UNION ALL SELECT 'invoice_without_lines', invoice_id, NULL
FROM ledger_invoices ANTI JOIN ledger_lines USING (invoice_id)
UNION ALL SELECT 'repeated_vendor', vendor_id, min(vendor_id) OVER (PARTITION BY name) AS lowest
FROM ledger_vendors QUALIFY lowest < vendor_id
UNION ALL SELECT 'repeated_customer', customer_id, min(customer_id) OVER (PARTITION BY name, address) AS lowest
FROM ledger_customers QUALIFY lowest < customer_id
UNION ALL SELECT 'repeated_invoice', invoice_id, min(invoice_id) OVER (PARTITION BY invoice_number) AS lowest
FROM ledger_invoices QUALIFY lowest < invoice_id
"""

CUSTOMER_GROUPS = """
WITH RECURSIVE identifiers AS (
    SELECT customer_id, unnest([
        CASE WHEN name || address IS NOT NULL THEN ['party', name, address] END,
        CASE WHEN contains(email, '@') THEN ['email', lower(email)] END,
        CASE WHEN length(digits) >= 7 THEN ['phone', digits] END
    ]) AS identifier
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM ledger_customers)
), links AS (
    SELECT DISTINCT one.customer_id AS one, other.customer_id AS other
    FROM identifiers one JOIN identifiers other USING (identifier)
), reached AS (
    SELECT customer_id, customer_id AS member FROM ledger_customers
    UNION SELECT customer_id, other FROM reached JOIN links ON one = member
), billed AS (
    SELECT customer_id AS member, count(*) AS invoices FROM ledger_invoices GROUP BY customer_id
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size,
    coalesce(sum(invoices), 0)::BIGINT AS group_invoices
FROM reached LEFT JOIN billed USING (member) GROUP BY customer_id
"""
