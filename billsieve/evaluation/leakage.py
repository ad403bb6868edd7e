"""Cost-based model evaluation. A leak is a false positive: a line approved although its invoice has a loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from billsieve.functions.labels import class_name
from billsieve.functions.money import expected_total, null_as_zero, round_cents
from billsieve.sources.schemas import INVOICE_TOTALS, LINE_NUMERIC_FIELDS


def _is_leak() -> Column:
    return (col("pred_num") == 1) & (col("label_num") == 0)


def _percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator, denominator) * 100


def with_label_names(scored: DataFrame) -> DataFrame:
    """Add ``pred_label`` and ``actual_label``."""
    return scored.withColumns(
        {"pred_label": class_name("pred_num"), "actual_label": class_name("label_num")}
    )


def summarise_leakage(scored: DataFrame) -> DataFrame:
    """Return one row summarising coverage, leakage and loss avoided. Losses are counted once per line."""
    line_count = count("*")
    leakage_count = count_if(_is_leak())
    leakage_cost = null_as_zero(F.sum(when(_is_leak(), col("saving_loss"))))
    possible_loss = null_as_zero(F.sum("saving_loss"))
    return scored.agg(
        line_count.alias("line_count"),
        _percent(count_if(col("pred_num") == 1), line_count).alias("coverage_pct"),
        leakage_count.alias("leakage_count"),
        _percent(leakage_count, line_count).alias("leakage_pct"),
        leakage_cost.alias("leakage_cost"),
        possible_loss.alias("possible_loss"),
        (possible_loss - leakage_cost).alias("loss_avoided"),
        _percent(possible_loss - leakage_cost, possible_loss).alias(
            "saving_coverage_pct"
        ),
    )


def find_leaked_lines(scored: DataFrame) -> DataFrame:
    """Return the false positive lines with their corrected invoice totals."""
    line_columns = (
        "line_item_id",
        "file_name",
        "invoice_number",
        "description",
        *LINE_NUMERIC_FIELDS,
        *INVOICE_TOTALS,
    )
    corrected_total = round_cents(expected_total()).alias("corrected_total_amount")
    leaked_lines = with_label_names(scored.filter(_is_leak()))
    return leaked_lines.select(
        *line_columns,
        corrected_total,
        "saving_loss",
        "pred_prob",
        "pred_label",
        "actual_label",
    )


def classify_files(scored: DataFrame) -> DataFrame:
    """Return one outcome per file, counting its loss once. A file is approved only if none of its lines is flagged.

    ``first_line_misleads`` marks flagged files whose first line, which is the one a lookup shows, was approved.
    """
    file_stats = scored.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(col("pred_num") == 0).alias("flagged_lines"),
        F.min("pred_prob").alias("min_pred_prob"),
        F.max("saving_loss").alias("loss"),
        min_by("pred_num", "line_item_id").alias("first_prediction"),
    )
    is_flagged = col("flagged_lines") > 0
    has_loss = col("loss") > 0
    outcome = (
        when(is_flagged & has_loss, "caught")
        .when(is_flagged, "false_alarm")
        .when(has_loss, "leaked")
        .otherwise("passed")
    )
    outcome_columns = {
        "outcome": outcome,
        "first_line_misleads": is_flagged & (col("first_prediction") == 1),
    }
    return file_stats.withColumns(outcome_columns).drop("first_prediction")


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute coverage and leakage at each threshold from 0% to 100%; a line is approved if its score exceeds it.

    Lines are pre-aggregated into at most 102 bins, by the highest threshold they exceed, before exploding
    to one row per threshold.
    """
    score = col("pred_prob")
    has_loss = col("label_num") == 0
    loss = col("saving_loss")
    nearest_pct = least(greatest(rint(score * 100), lit(0)), lit(100))
    bins = scored.groupBy(
        when(score > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .alias("passes")
    ).agg(
        count("*").alias("lines"),
        count_if(has_loss).alias("leaks"),
        null_as_zero(F.sum(when(has_loss, loss))).alias("leaked"),
        F.sum(loss).alias("loss"),
    )
    threshold = col("threshold_pct")
    approved_bins = F.filter(
        "bands", lambda score_bin: score_bin["passes"] >= threshold
    )
    flagged_bins = F.filter("bands", lambda score_bin: score_bin["passes"] < threshold)

    def sum_array(values: Column, data_type: str) -> Column:
        return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)

    approved_count = sum_array(approved_bins["lines"], "bigint")
    return (
        bins.agg(
            sort_array(collect_list(struct(*bins.columns)), asc=False).alias("bands")
        )
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .select(
            threshold,
            approved_count.alias("passed_lines"),
            _percent(approved_count, sum_array(col("bands.lines"), "bigint")).alias(
                "coverage_pct"
            ),
            sum_array(approved_bins["leaks"], "bigint").alias("leakage_count"),
            sum_array(approved_bins["leaked"], "double").alias("leakage_cost"),
            _percent(
                sum_array(flagged_bins["loss"], "double"),
                sum_array(col("bands.loss"), "double"),
            ).alias("saving_coverage_pct"),
        )
    )
