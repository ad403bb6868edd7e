"""Partitioning helpers for cases where Spark's size-based partition count is a poor fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table if it would leave most cores idle. A large table is never shuffled for this."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores / 2 <= num_partitions <= 2 * num_cores:
        # A file with one huge row group yields several input splits, only one of which is non-empty.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_partitions < num_cores / 2 else df


def prevent_aqe_coalescing(aggregated: DataFrame) -> DataFrame:
    """Repartition an aggregation's result to the full shuffle partition count so that AQE doesn't coalesce it."""
    return aggregated.repartition(shuffle_partitions(aggregated.sparkSession))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most the shuffle partition count, without a shuffle.

    A single task merges the per-partition sketches, so their number must not grow with the input.
    """
    return df.coalesce(shuffle_partitions(df.sparkSession))
