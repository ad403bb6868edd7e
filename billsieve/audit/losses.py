"""Losses from incorrect invoice totals, aggregated by cause, vendor and month.

All sums are in integer cents. An invoice whose cent values overflow 64 bits is still validated, but every metric
that includes those values is null, and null losses rank first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    trunc,
    try_subtract,
    try_sum,
    when,
)

from billsieve.functions.dates import iso_date
from billsieve.functions.money import (
    cents,
    gap_cents,
    loss_cents,
    null_as_zero,
    is_total_correct,
    is_underbilled,
    checked_sum,
)
from billsieve.ledger.integrity import RELOAD_KEY
from billsieve.operators.first_rows import first_row_per_key
from billsieve.operators.joins import join_lookups_salted
from billsieve.operators.ordering import running_totals
from billsieve.operators.parallelism import coalesce_for_sketch
from billsieve.session import checkpoint


def _deduplicate_invoices(invoices: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the first loaded row per invoice, with ``is_wrong``, ``loss`` and ``columns``.

    Columns are projected first so that only these values and the keys are shuffled.
    """
    audit_columns = (~is_total_correct()).alias("is_wrong"), loss_cents().alias("loss")
    return first_row_per_key(
        invoices.select(*RELOAD_KEY, "invoice_id", *audit_columns, *columns),
        RELOAD_KEY,
        "invoice_id",
    )


def _loss_aggregates() -> list[Column]:
    return [
        count("*").alias("invoices"),
        count_if("is_wrong").alias("wrong_invoices"),
        checked_sum("loss").alias("loss_cents"),
    ]


def _names(table: DataFrame, entity: str) -> DataFrame:
    return table.select(f"{entity}_id", col("name").alias(f"{entity}_name"))


def summarise_error_causes(invoices: DataFrame) -> DataFrame:
    """Group incorrect totals by likely cause and sum their losses and overcharges.

    A missing total or subtotal suggests an extraction error; omitted taxes or discounts suggest a billing error.
    """
    cause = (
        when(isnull("total_amount"), "total_missing")
        .when(isnull("subtotal"), "subtotal_missing")
        .when(gap_cents() == cents(col("taxes")), "taxes_left_out")
        .when(gap_cents() == cents(-col("discount")), "discount_ignored")
        .otherwise("other")
    )
    overcharge = (
        when(is_underbilled(), 0)
        .otherwise(try_subtract(lit(0), gap_cents()))
        .alias("excess")
    )
    by_cause = (
        _deduplicate_invoices(invoices, cause.alias("cause"), overcharge)
        .filter("is_wrong")
        .groupBy("cause")
    )
    return by_cause.agg(
        *_loss_aggregates(), checked_sum("excess").alias("overcharge_cents")
    ).drop("wrong_invoices")


def rank_vendors(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Rank vendor names by descending loss. Ties share a ``loss_rank``, and unknown vendors form one group."""
    per_id = (
        _deduplicate_invoices(invoices, "vendor_id")
        .groupBy("vendor_id")
        .agg(*_loss_aggregates())
    )
    sums = [
        checked_sum(name).alias(name)
        for name in ("invoices", "wrong_invoices", "loss_cents")
    ]
    per_name = checkpoint(
        per_id.join(_names(vendors, "vendor"), "vendor_id", "left")
        .groupBy("vendor_name")
        .agg(*sums)
    )

    tie_count = col("count")
    sort_order = [desc_nulls_first("loss_cents")]
    cumulative_counts, _ = running_totals(
        per_name.groupBy("loss_cents").count(), sort_order, {"so_far": tie_count}
    )
    return join_lookups_salted(
        per_name, "vendor_name", (cumulative_counts, ["loss_cents"])
    ).select(
        "vendor_name",
        "invoices",
        "wrong_invoices",
        (col("wrong_invoices") / col("invoices")).alias("wrong_share"),
        "loss_cents",
        (col("so_far") - tie_count + 1).alias("loss_rank"),
    )


def monthly_trend(invoices: DataFrame) -> DataFrame:
    """Compute monthly invoice and error counts, billed amount, loss and cumulative loss.

    Undated invoices are grouped under a null month and excluded from the cumulative loss.
    """
    month = trunc(iso_date(col("invoice_date")), "month").alias("month")
    deduplicated = _deduplicate_invoices(
        invoices, month, cents(null_as_zero("total_amount")).alias("billed")
    )
    monthly_totals = deduplicated.groupBy("month").agg(
        *_loss_aggregates(), checked_sum("billed").alias("billed_cents")
    )
    # The window partitions stay small because there is only one row per month.
    has_month = isnotnull("month")
    running_window = Window.partitionBy(has_month).orderBy("month")
    has_no_nulls = bool_and(isnotnull("loss_cents")).over(running_window)
    running_loss = when(
        has_month & has_no_nulls, try_sum("loss_cents").over(running_window)
    )
    return monthly_totals.select(
        "month",
        "invoices",
        "wrong_invoices",
        "billed_cents",
        "loss_cents",
        running_loss.alias("running_loss_cents"),
    )


def worst_invoices(
    invoices: DataFrame, vendors: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` invoices by loss for each vendor name, with their customer names.

    Spark applies the limit within each task before the shuffle, so a skewed vendor doesn't overload one partition.
    """
    loss_invoices = checkpoint(
        _deduplicate_invoices(invoices, "vendor_id", "customer_id").filter(
            ~col("loss").eqNullSafe(0)
        )
    )
    rank = row_number().over(
        Window.partitionBy("vendor_name").orderBy(
            desc_nulls_first("loss"), "invoice_id"
        )
    )
    with_vendor = join_lookups_salted(
        loss_invoices, "invoice_id", (_names(vendors, "vendor"), ["vendor_id"])
    )
    top_invoices = checkpoint(
        with_vendor.withColumn("place", rank).filter(col("place") <= top_n)
    )
    return join_lookups_salted(
        top_invoices, "invoice_id", (_names(customers, "customer"), ["customer_id"])
    ).select(
        "vendor_name",
        "place",
        "invoice_id",
        *RELOAD_KEY,
        "customer_name",
        col("loss").alias("loss_cents"),
    )


def loss_quantiles(
    invoices: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the count, maximum and approximate percentiles of losses per ``vendor_id``, using a mergeable sketch."""
    # A loss that overflows 64 bits enters the sketch as the maximum bigint and is converted back to null in the output.
    overflow_sentinel = lit(2**63 - 1)
    losses = invoices.filter(is_underbilled()).select(
        "vendor_id", coalesce(gap_cents(), overflow_sentinel).alias("loss")
    )
    quantiles = percentile_approx(
        "loss", [percentile / 100 for percentile in percentiles], accuracy=2_000
    )
    metrics = {
        f"p{percentile}_cents": quantiles[index]
        for index, percentile in enumerate(percentiles)
    }
    metrics["max_cents"] = F.max("loss")
    metric_columns = [
        when(value < overflow_sentinel, value).alias(name)
        for name, value in metrics.items()
    ]
    return (
        coalesce_for_sketch(losses)
        .groupBy("vendor_id")
        .agg(count("*").alias("loss_count"), *metric_columns)
    )
