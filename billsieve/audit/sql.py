"""DuckDB SQL equivalents of the audit jobs."""

from billsieve.functions.sql import BILLED_CENTS, EXPECTED_CENTS, cents, iso_date

INVOICE_TOTAL_AUDIT = f"""
WITH billed AS (
    SELECT line_item_id, coalesce(file_name, '') AS file, coalesce(total_amount, 0) AS total,
        {EXPECTED_CENTS} / 100 AS corrected, {EXPECTED_CENTS} = {BILLED_CENTS} AS adds_up
    FROM ledger_lines JOIN ledger_invoices USING (invoice_id)
)
SELECT file AS file_name, count(*) AS line_count, arg_min(total, line_item_id) AS total_amount,
    arg_min(corrected, line_item_id) AS corrected_total_amount, NOT arg_min(adds_up, line_item_id) AS is_wrong,
    max(greatest(corrected - total, 0)) AS saving_loss,
    CASE WHEN bool_and(adds_up) THEN 'correct' ELSE 'not_correct' END AS invoice_label
FROM billed GROUP BY file
"""

LOSS_SUMMARY = """
SELECT count(*) AS files, count(*) FILTER (loss > 0) AS files_with_loss, coalesce(sum(loss), 0) AS total_loss,
    avg(loss) AS mean_loss, avg(loss) FILTER (loss > 0) AS mean_loss_when_lost, max(loss) AS max_loss
FROM (SELECT max(saving_loss) AS loss FROM training_lines GROUP BY file_name)
"""

LABEL_DISAGREEMENT = f"""
WITH labelled AS (
    SELECT file_name, (saving_loss = 0)::INT AS label_num,
        CASE WHEN bool_and({EXPECTED_CENTS} = {BILLED_CENTS}) OVER (PARTITION BY file_name)
             THEN 'correct' ELSE 'not_correct' END AS label
    FROM training_lines
)
SELECT label, label_num, count(file_name) AS line_count, count(DISTINCT file_name) AS file_count
FROM (VALUES ('correct', 0), ('correct', 1), ('not_correct', 0), ('not_correct', 1)) pairs(label, label_num)
LEFT JOIN labelled USING (label, label_num) GROUP BY label, label_num
"""

FAULTY_LINE_AMOUNTS = f"""
WITH figures AS (
    SELECT *, {cents("quantity * unit_price")} AS expected_cents, {cents("amount")} AS amount_cents FROM ledger_lines
)
SELECT line_item_id, invoice_id,
    CASE WHEN expected_cents + amount_cents IS NULL THEN 'incomplete' ELSE 'mismatch' END AS problem,
    expected_cents, amount_cents
FROM figures WHERE (abs(expected_cents - amount_cents) <= 1) IS NOT TRUE
"""

SUBTOTAL_RECONCILIATION = f"""
WITH sums AS (
    SELECT invoice_id, count(line_item_id) AS line_count, count(line_item_id) - count(amount) AS missing_amounts,
        coalesce(sum({cents("amount")}), 0)::BIGINT AS lines_cents, any_value({cents("subtotal")}) AS subtotal_cents
    FROM ledger_invoices LEFT JOIN ledger_lines USING (invoice_id) GROUP BY invoice_id
)
SELECT *,
    CASE WHEN line_count = 0 THEN 'no_lines'
         WHEN subtotal_cents IS NULL OR missing_amounts > 0 THEN 'incomplete'
         WHEN lines_cents = subtotal_cents THEN 'equal'
         ELSE 'different' END AS status
FROM sums
"""

_INVOICE_GAPS = f"""
SELECT *, {EXPECTED_CENTS} - {BILLED_CENTS} AS gap FROM ledger_invoices
QUALIFY invoice_id = min(invoice_id) OVER (PARTITION BY file_name, invoice_number)
"""

TOTAL_ERROR_CAUSES = f"""
SELECT
    CASE WHEN total_amount IS NULL THEN 'total_missing'
         WHEN subtotal IS NULL THEN 'subtotal_missing'
         WHEN gap = {cents("taxes")} THEN 'taxes_left_out'
         WHEN gap = -{cents("discount")} THEN 'discount_ignored'
         ELSE 'other' END AS cause,
    count(*) AS invoices, sum(greatest(gap, 0))::BIGINT AS loss_cents,
    sum(greatest(-gap, 0))::BIGINT AS overcharge_cents
FROM ({_INVOICE_GAPS}) WHERE gap <> 0 GROUP BY cause
"""

VENDOR_LOSS_RANKING = f"""
SELECT name AS vendor_name, count(*) AS invoices, count(*) FILTER (gap <> 0) AS wrong_invoices,
    wrong_invoices / invoices AS wrong_share, sum(greatest(gap, 0))::BIGINT AS loss_cents,
    rank() OVER (ORDER BY loss_cents DESC) AS loss_rank
FROM ({_INVOICE_GAPS}) LEFT JOIN ledger_vendors USING (vendor_id) GROUP BY name
"""

MONTHLY_LOSS_TREND = f"""
WITH months AS (
    SELECT date_trunc('month', {iso_date("invoice_date")})::DATE AS month, count(*) AS invoices,
        count(*) FILTER (gap <> 0) AS wrong_invoices, sum({BILLED_CENTS})::BIGINT AS billed_cents,
        sum(greatest(gap, 0))::BIGINT AS loss_cents
    FROM ({_INVOICE_GAPS}) GROUP BY 1
)
SELECT *, (SELECT sum(loss_cents) FROM months earlier WHERE earlier.month <= months.month)::BIGINT AS running_loss_cents
FROM months
"""

TOP_LOSS_INVOICES = f"""
SELECT vendor.name AS vendor_name,
    row_number() OVER (PARTITION BY vendor.name ORDER BY gap DESC, invoice_id)::INT AS place,
    invoice_id, file_name, invoice_number, customer.name AS customer_name, gap AS loss_cents
FROM ({_INVOICE_GAPS}) LEFT JOIN ledger_vendors vendor USING (vendor_id) LEFT JOIN ledger_customers customer USING (customer_id)
WHERE gap > 0 QUALIFY place <= 10
"""
