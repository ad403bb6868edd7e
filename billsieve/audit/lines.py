"""Line item checks: amount validation, subtotal reconciliation and label comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from billsieve.functions.labels import CLASS_NAMES, label_name, label_num
from billsieve.functions.money import cents, null_as_zero, is_total_correct, checked_sum


def find_invalid_line_amounts(lines: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Return lines with a null numeric field ('incomplete') or where quantity * price != amount ('mismatch')."""
    expected = col("quantity") * col("unit_price")
    amount = col("amount")
    diff_cents = F.abs(rint(expected * 100) - rint(amount * 100))
    problem = when(diff_cents.isNull(), "incomplete").when(
        diff_cents > tolerance_cents, "mismatch"
    )
    return lines.select(
        "line_item_id",
        "invoice_id",
        problem.alias("problem"),
        cents(expected).alias("expected_cents"),
        cents(amount).alias("amount_cents"),
    ).filter(isnotnull("problem"))


def reconcile_subtotals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each invoice's subtotal with the sum of its lines.

    The status is 'no_lines', 'incomplete', 'equal' or 'different'. Cent values that overflow 64 bits
    are null, in which case the amounts are compared as doubles.
    """
    line_totals = lines.groupBy("invoice_id").agg(
        count("*").alias("line_count"),
        count_if(isnull("amount")).alias("missing_amounts"),
        checked_sum(cents(null_as_zero("amount"))).alias("lines_cents"),
        F.sum("amount").alias("lines_amount"),
    )
    has_no_lines = isnull("line_count")
    subtotal_cents = cents(col("subtotal"))
    is_match = coalesce(
        col("lines_cents") == subtotal_cents, col("lines_amount") == col("subtotal")
    )
    status = (
        when(has_no_lines, "no_lines")
        .when(isnull("subtotal") | (col("missing_amounts") > 0), "incomplete")
        .when(is_match, "equal")
        .otherwise("different")
    )
    return invoices.join(line_totals, "invoice_id", "left").select(
        "invoice_id",
        *[null_as_zero(name).alias(name) for name in ("line_count", "missing_amounts")],
        when(has_no_lines, 0).otherwise(col("lines_cents")).alias("lines_cents"),
        subtotal_cents.alias("subtotal_cents"),
        status.alias("status"),
    )


def crosstab_labels(training_lines: DataFrame) -> DataFrame:
    """Count lines and files for all four pairs of the file's arithmetic ``label`` and the line's ``label_num``.

    'not_correct' with ``label_num`` 1 indicates an overcharged invoice: the total is incorrect but causes no loss.
    """
    files = training_lines.groupBy("file_name").agg(
        label_name(bool_and(is_total_correct())).alias("label"),
        *[
            count_if(label_num() == class_id).alias(f"lines_{class_id}")
            for class_id in (0, 1)
        ],
    )
    cells = []
    for label in CLASS_NAMES:
        for class_id in (0, 1):
            line_count = when(col("label") == label, col(f"lines_{class_id}"))
            cells.append(
                struct(
                    lit(label),
                    lit(class_id),
                    null_as_zero(F.sum(line_count)),
                    count_if(line_count > 0),
                )
            )
    crosstab = files.agg(array(*cells).alias("cells"))
    return crosstab.select(
        inline("cells").alias("label", "label_num", "line_count", "file_count")
    )
