"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from billsieve.operators.parallelism import coalesce_for_sketch, shuffle_partitions
from billsieve.session import checkpoint
from billsieve.sources.tables import observe_counts

_MAX_HOT_KEYS = 100
_MAX_TRACKED_KEYS = 1_000
_SALT_BUCKETS_PER_PARTITION = 8
_MIN_SALT_BUCKET_ROWS = 1_000
_BYTES_PER_BROADCAST_ROW = 48
_MAX_PUSHDOWN_KEYS = 1_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with unique keys, using null-safe equality.

    A null-safe join never reuses the partitioning of an earlier aggregation. Each side therefore
    gets its own shuffle, which adaptive query execution (AQE) needs in order to split
    a skewed partition, or to broadcast the lookup when runtime statistics show it is small.
    """
    lookup_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in lookup_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(lookup_aliases), conditions, how).drop(
        *lookup_aliases.values()
    )


def prevent_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. Spark's size estimates ignore explodes and array lengths."""
    return lookup.hint("merge")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has no join hint and its estimated size is within the auto-broadcast threshold."""
    execution = df._jdf.queryExecution()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        execution.optimizedPlan().stats().sizeInBytes() <= threshold
        and "ResolvedHint" not in execution.analyzed().toString()
    )


def join_lookups_salted(
    df: DataFrame,
    row_id: str,
    *lookups: tuple[DataFrame, Sequence[str]],
    how: str = "left",
) -> DataFrame:
    """Apply :func:`join_lookup` to each ``(lookup, join keys)`` pair in turn, salting hot keys.

    Meant for tables in which one invoice, vendor or name can account for a third of the rows. An extra pass
    over the join keys detects hot keys with a fixed-size sketch, so ``df`` should be cheap to read twice.
    Rows with a hot key are salted by ``row_id`` into as many buckets as needed, and only the matching
    lookup rows are replicated. The sketch affects only the partitioning, never the result.
    It is skipped if either side is small enough to broadcast, since there is then no shuffle to skew.
    """
    total_rows, top_keys = 0, [[] for _ in lookups]
    if not (
        _is_broadcastable(df) or all(_is_broadcastable(lookup) for lookup, _ in lookups)
    ):
        sketch_size = lit(_MAX_HOT_KEYS), lit(_MAX_TRACKED_KEYS)
        sketches = [
            call_function("approx_top_k", xxhash64(*on), *sketch_size)
            for _, on in lookups
        ]
        total_rows, *top_keys = (
            coalesce_for_sketch(df).agg(F.count("*"), *sketches).first()
        )
    bucket_size = max(
        total_rows
        // (_SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)),
        _MIN_SALT_BUCKET_ROWS,
    )
    for (lookup, on), counts in zip(lookups, top_keys):
        hot_key_entries = [
            f"{key_hash}L, {count // bucket_size}"
            for key_hash, count in counts or []
            if count >= 2 * bucket_size
        ]
        if hot_key_entries:
            num_buckets = coalesce(
                try_element_at(
                    expr(f"map({', '.join(hot_key_entries)})"), xxhash64(*on)
                ),
                lit(1),
            )
            df = df.withColumn("_salt", pmod(xxhash64(row_id), num_buckets).cast("int"))
            lookup = lookup.withColumn(
                "_salt", explode(sequence(lit(0), num_buckets - 1))
            )
        df = join_lookup(
            df, lookup, [*on, "_salt"] if hot_key_entries else on, how
        ).drop("_salt")
    return df


def prefilter(
    wanted: DataFrame, limit_bytes: int = 64 << 20
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins its input to the ``wanted`` keys, to avoid shuffling a large table for a few keys.

    The distinct keys are measured first and broadcast only if they fit ``limit_bytes``. Otherwise the
    function is a no-op, so it can speed up a later join but must never replace one. Up to 1,000 keys are
    also pushed down to the scan as a predicate, which skips most of a table that is sorted by them.
    """
    size_bytes = F.sum(
        octet_length(concat_ws("", *wanted.columns)) + _BYTES_PER_BROADCAST_ROW
    )
    keys, observation = observe_counts(wanted.distinct(), bytes=size_bytes)
    keys = checkpoint(keys)
    if (observation.get["bytes"] or 0) > limit_bytes:
        return lambda df: df
    leading_key, predicate = col(keys.columns[0]), lit(True)
    if observation.get["rows"] <= _MAX_PUSHDOWN_KEYS:
        values = {row[0] for row in keys.collect()}
        predicate = leading_key.isin(list(values - {None})) | (
            leading_key.isNull() & lit(None in values)
        )
    return lambda df: join_lookup(
        df.filter(predicate), broadcast(keys), keys.columns, "left_semi"
    )
