"""Deduplication by key, keeping the first or last row in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func,
    order: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, order).alias("_row"), *extra_aggs
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, with any ``extra_aggs`` as additional columns.

    Uses an aggregation rather than a window, so each task shuffles one row per key, even for hot keys.
    """
    return _select_row_per_key(df, keys, min_by, order, extra_aggs)


def first_row_per_key_with_lookup(
    df: DataFrame, keys: Sequence[str], order: str, lookup: DataFrame
) -> DataFrame:
    """Apply :func:`first_row_per_key` and add the columns of a ``lookup`` with unique keys, null where unmatched.

    Both tables go through a single aggregation. A null-safe join would shuffle the deduplicated rows again.
    """

    def nest_values(table: DataFrame, name: str) -> DataFrame:
        return table.select(*keys, struct(*table.drop(*keys).columns).alias(name))

    unioned = nest_values(df, "_own").unionByName(
        nest_values(lookup, "_lookup"), allowMissingColumns=True
    )
    deduplicated = first_row_per_key(
        unioned,
        keys,
        f"_own.{order}",
        count("_own").alias("_count"),
        F.max("_lookup").alias("_found"),
    )
    return deduplicated.filter(col("_count") > 0).select(*keys, "_own.*", "_found.*")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order`` per key; see :func:`first_row_per_key`."""
    return _select_row_per_key(df, keys, max_by, order, extra_aggs)
