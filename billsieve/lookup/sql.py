"""DuckDB reference SQL for the prediction match audit."""

from billsieve.functions.sql import base_name

PREDICTION_MATCHES = f"""
WITH documents AS (
    SELECT DISTINCT file_name, {base_name("file_name")} AS base FROM invoice_files WHERE file_name LIKE '%.json'
), scored AS (
    SELECT file_name AS scored_file, lower(file_name) AS folded, min(line_item_id) AS first_line
    FROM scored_lines GROUP BY file_name
), matches AS (
    SELECT file_name, arg_min(scored_file, first_line) AS matched_file, count(scored_file) AS candidate_files
    FROM documents LEFT JOIN scored ON contains(folded, base) GROUP BY file_name
)
SELECT file_name,
    CASE WHEN matched_file IS NULL THEN 'none'
         WHEN matched_file = file_name THEN 'own'
         WHEN file_name IN (SELECT scored_file FROM scored) THEN 'shadowed'
         ELSE 'foreign' END AS status,
    matched_file, candidate_files
FROM matches
"""
