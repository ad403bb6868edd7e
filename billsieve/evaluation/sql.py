"""DuckDB reference queries for the evaluation jobs."""

from billsieve.functions.sql import EXPECTED_CENTS, class_name

PUBLISHED_PREDICTIONS = f"""
SELECT line_item_id, nullif(COLUMNS(['file_name', 'invoice_number', 'description']), ''),
    quantity, unit_price, amount, subtotal, discount, taxes, total_amount, saving_loss, label_num, pred_num, pred_prob,
    {class_name("pred_num")} AS pred_label, {class_name("label_num")} AS actual_label
FROM scored_lines
"""

METRIC_SUMMARY = """
SELECT count(*) AS line_count, count(*) FILTER (pred_num = label_num) AS correct_count,
    avg((pred_num = label_num)::INT) AS accuracy,
    avg(-ln(greatest(CASE WHEN label_num = 1 THEN pred_prob ELSE 1 - pred_prob END, 1e-15))) AS log_loss
FROM scored_lines
"""

CONFUSION_MATRIX = f"""
SELECT {class_name("label_num")} AS actual_label,
    count(*) FILTER (pred_num = 0) AS predicted_not_correct, count(*) FILTER (pred_num = 1) AS predicted_correct
FROM (VALUES (0), (1)) classes(label_num) LEFT JOIN scored_lines USING (label_num) GROUP BY label_num
"""

CLASSIFICATION_REPORT = f"""
WITH shares AS (
    SELECT {class_name("class")} AS class_name,
        (SELECT coalesce(avg((label_num = pred_num)::INT), 0) FROM scored_lines WHERE pred_num = class) AS precision,
        (SELECT coalesce(avg((label_num = pred_num)::INT), 0) FROM scored_lines WHERE label_num = class) AS recall,
        (SELECT count(*) FROM scored_lines WHERE label_num = class) AS support
    FROM (VALUES (0), (1)) classes(class)
), per_class AS (
    SELECT class_name, precision, recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM shares
)
SELECT * FROM per_class
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class
UNION ALL SELECT 'weighted avg',
    coalesce(sum(COLUMNS(['precision', 'recall', 'f1']) * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM per_class
"""

_CURVE_POINTS = """
SELECT row_number() OVER downwards AS point, pred_prob AS threshold,
    (sum(sum(label_num)) OVER downwards)::BIGINT AS true_positives,
    (sum(sum(1 - label_num)) OVER downwards)::BIGINT AS false_positives
FROM scored_lines GROUP BY pred_prob WINDOW downwards AS (ORDER BY pred_prob DESC)
UNION ALL SELECT 0, NULL, 0, 0
"""

ROC_CURVE = f"""
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
FROM ({_CURVE_POINTS})
"""

PRECISION_RECALL_CURVE = f"""
SELECT point, threshold,
    CASE WHEN point = 0 THEN 1 ELSE true_positives / (true_positives + false_positives) END AS precision,
    CASE WHEN point = 0 THEN 0 ELSE tpr END AS recall
FROM ({ROC_CURVE})
"""

ROC_AUC = """
WITH ranked AS (
    SELECT label_num, rank() OVER (ORDER BY pred_prob) + (count(*) OVER (PARTITION BY pred_prob) - 1) / 2 AS mid_rank
    FROM scored_lines
)
SELECT count(*) FILTER (label_num = 1) AS positives, count(*) FILTER (label_num = 0) AS negatives,
    (sum(mid_rank * label_num) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
"""

LEAKAGE_REPORT = """
SELECT count(*) AS line_count, 100 * avg(pred_num) AS coverage_pct,
    count(*) FILTER (is_leak) AS leakage_count, 100 * avg(is_leak::INT) AS leakage_pct,
    coalesce(sum(saving_loss) FILTER (is_leak), 0) AS leakage_cost, coalesce(sum(saving_loss), 0) AS possible_loss,
    possible_loss - leakage_cost AS loss_avoided, 100 * loss_avoided / nullif(possible_loss, 0) AS saving_coverage_pct
FROM (SELECT *, pred_num = 1 AND label_num = 0 AS is_leak FROM scored_lines)
"""

FALSE_POSITIVES = f"""
SELECT line_item_id, file_name, invoice_number, description, quantity, unit_price, amount,
    subtotal, discount, taxes, total_amount, {EXPECTED_CENTS} / 100 AS corrected_total_amount, saving_loss, pred_prob,
    'correct' AS pred_label, 'not_correct' AS actual_label
FROM scored_lines WHERE pred_num = 1 AND label_num = 0
"""

INVOICE_LEAKAGE = """
SELECT file_name, count(*) AS line_count, count(*) FILTER (pred_num = 0) AS flagged_lines,
    min(pred_prob) AS min_pred_prob, max(saving_loss) AS loss,
    CASE WHEN flagged_lines = 0 THEN if(loss > 0, 'leaked', 'passed') ELSE if(loss > 0, 'caught', 'false_alarm') END
        AS outcome,
    flagged_lines > 0 AND arg_min(pred_num, line_item_id) = 1 AS first_line_misleads
FROM scored_lines GROUP BY file_name
"""

APPROVAL_THRESHOLD_SWEEP = """
WITH passing AS (
    SELECT threshold_pct::INT AS threshold_pct, count(pred_prob) AS passed_lines,
        count(*) FILTER (label_num = 0) AS leakage_count,
        coalesce(sum(saving_loss) FILTER (label_num = 0), 0) AS leakage_cost,
        coalesce(sum(saving_loss), 0) AS passed_loss
    FROM range(101) thresholds(threshold_pct) LEFT JOIN scored_lines ON pred_prob > threshold_pct / 100
    GROUP BY threshold_pct
)
SELECT threshold_pct, passed_lines,
    100 * passed_lines / (SELECT nullif(count(*), 0) FROM scored_lines) AS coverage_pct, leakage_count, leakage_cost,
    100 - 100 * passed_loss / (SELECT nullif(sum(saving_loss), 0) FROM scored_lines) AS saving_coverage_pct
FROM passing
"""

SCORE_CALIBRATION = """
SELECT least(floor(pred_prob * 10), 9)::INT AS band, count(*) AS line_count, avg(pred_prob) AS mean_pred_prob,
    avg(label_num) AS share_without_loss, sum(saving_loss) AS loss
FROM scored_lines GROUP BY band
"""
