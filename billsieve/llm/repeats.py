"""Helpers for removing runs of consecutive lines or sentences from documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from billsieve.functions.nested import let
from billsieve.llm.frames import DOC_KEY, doc_key_columns, pack_columns, unpack_columns
from billsieve.operators.joins import join_lookup, prevent_broadcast


def array_indices(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(items, lambda _, index: index)


def remove_runs(
    docs: DataFrame, runs: DataFrame, split: Callable[[Column], Column], separator: str
) -> DataFrame:
    """Remove the segments covered by ``runs`` from each document's ``text``.

    ``split`` splits the text into segments, and the remaining ones are rejoined with ``separator``. Each run has its
    document's ``DOC_KEY`` and zero-based, inclusive ``first`` and ``last`` segment indices. Adds ``removed`` (the
    merged runs) and ``n_removed`` (the number of segments removed).
    """
    with_runs = join_lookup(
        pack_columns(docs, **doc_key_columns()),
        prevent_broadcast(_merge_overlapping_runs(runs)),
        DOC_KEY,
    )
    removed = coalesce("removed", array().cast("array<struct<first: int, last: int>>"))
    removed_indices = flatten(
        transform(removed, lambda run: sequence(run["first"], run["last"]))
    )

    def join_remaining(segments: Column) -> Column:
        return array_join(
            transform(
                array_except(array_indices(segments), removed_indices),
                lambda i: segments[i],
            ),
            separator,
        )

    text = when(col("removed").isNull(), col("row.text")).otherwise(
        let(split(col("row.text")), join_remaining)
    )
    return unpack_columns(
        with_runs,
        text=text,
        removed=removed,
        n_removed=size(removed_indices).cast("bigint"),
    )


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs and collect them into a sorted array per document."""
    window = Window.partitionBy(*DOC_KEY).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("after_gap", col("first") > max_previous_end + 1)
    runs = runs.withColumn("stretch", count_if("after_gap").over(window))
    merged = runs.groupBy(*DOC_KEY, "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("first", "last"))).alias("removed")
    )
