"""Row numbers and running totals over a global order, without a single-partition window.

The rows are range-partitioned and checkpointed, which keeps the partitions stable even if tasks are retried.
Each partition's starting offset is then computed from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from billsieve.functions.nested import number_array
from billsieve.session import checkpoint


def _value_for_range(summaries: list[Row], values: Sequence[int]) -> Column:
    """Look up the value for the current row's range partition."""
    by_partition = [0] * (summaries[-1]["_range"] + 1 if summaries else 1)
    for summary, value in zip(summaries, values):
        by_partition[summary["_range"]] = value
    return get(number_array(by_partition, "bigint"), "_range")


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as column ``name``. ``order`` must have no ties.

    The result reads from a checkpoint, so it is cheap to reuse. It has ``tasks`` partitions; by default
    the partition count depends on the data size.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    ordered = (
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        if tasks
        else rows.orderBy(*order)
    )
    partitioned = checkpoint(ordered.withColumns(position_cols))
    summaries = sorted(
        partitioned.groupBy("_range")
        .agg(count("*").alias("rows"), F.min("_slot").alias("slot"))
        .collect()
    )
    starts = accumulate((summary["rows"] for summary in summaries), initial=start)
    offset = _value_for_range(
        summaries,
        [first - summary["slot"] for summary, first in zip(summaries, starts)],
    )
    return partitioned.select((col("_slot") + offset).alias(name), *rows.columns)


def running_totals(
    rows: DataFrame, order: Sequence[Column | str], counts: dict[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a cumulative sum, including the current row, for each named integer expression in ``counts``.

    ``order`` must have no ties: aggregate tied rows first. Also returns the grand total per name.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order).withColumns(
            {"_range": spark_partition_id(), **counts}
        )
    )
    summaries = sorted(
        partitioned.groupBy("_range")
        .agg(*[F.sum(name).alias(name) for name in counts])
        .collect()
    )
    offsets = {
        name: list(accumulate((summary[name] for summary in summaries), initial=0))
        for name in counts
    }
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(name).over(window) + _value_for_range(summaries, offsets[name])
        for name in counts
    }
    return partitioned.withColumns(running_sums).drop("_range"), {
        name: sums[-1] for name, sums in offsets.items()
    }
