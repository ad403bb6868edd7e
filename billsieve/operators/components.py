"""Connected components of nodes linked by shared keys."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from billsieve.operators.joins import (
    join_lookup,
    join_lookups_salted,
    prevent_broadcast,
)
from billsieve.session import new_folder
from billsieve.sources.tables import observe_counts, write_table

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(
    node_keys: DataFrame, max_union_find_rows: int = 200_000
) -> DataFrame:
    """Compute ``(node, component)`` rows from ``(node, key)`` rows with bigint nodes.

    ``component`` is the ID of one representative node. Nodes that share no key are omitted.
    Pairwise edges are never generated: each iteration merges every node into the lowest-hashed node
    it shares a key with, so even a hot key on a third of all nodes collapses at once. The hash is
    reseeded per iteration, which roughly halves a chain each time. Once at most ``max_union_find_rows``
    rows remain, a single task runs union-find on them to avoid a long tail of tiny iterations.

    Each iteration is written to tables. A checkpoint would keep Spark's size estimate, which every join squares.
    """
    work_dir = new_folder(node_keys.sparkSession)
    merges = []
    for iteration in itertools.count():
        shared, observation = observe_counts(_assign_key_leaders(node_keys, iteration))
        shared = write_table(shared, work_dir, "shared_holdings")
        if merges and observation.get["rows"] <= max_union_find_rows:
            break
        parent = min_by("leader", xxhash64(lit(iteration), "leader"))
        merges.append(
            write_table(
                shared.groupBy("node").agg(parent.alias("parent")), work_dir, "merges"
            )
        )
        node_keys = (
            join_lookup(shared, merges[-1], ["node"])
            .select(col("parent").alias("node"), "key")
            .distinct()
        )

    components = (
        shared.select("node", "leader")
        .coalesce(1)
        .mapInArrow(_run_union_find, "node bigint, component bigint")
    )
    for merge in reversed(merges):
        merged = join_lookups_salted(
            merge, "node", (components.withColumnRenamed("node", "parent"), ["parent"])
        )
        components = merged.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return components


def _assign_key_leaders(node_keys: DataFrame, iteration: int) -> DataFrame:
    """Keep rows whose key has multiple nodes, and add the key's lowest-hashed node as ``leader``."""
    keys = node_keys.groupBy("key").agg(
        min_by("node", xxhash64(lit(iteration), "node")).alias("leader"),
        (F.min("node") < F.max("node")).alias("is_shared"),
    )
    leaders = prevent_broadcast(keys.filter("is_shared").drop("is_shared"))
    return join_lookups_salted(node_keys, "node", (leaders, ["key"]), how="inner")


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over the bounded set of remaining ``(node, leader)`` edges."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for node, leader in zip(batch["node"].to_pylist(), batch["leader"].to_pylist()):
            parents[find_root(node)] = find_root(leader)
    columns = [
        pa.array(list(parents), pa.int64()),
        pa.array([find_root(node) for node in parents], pa.int64()),
    ]
    yield pa.record_batch(columns, names=["node", "component"])
