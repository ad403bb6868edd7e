"""Exact top-k inner product search using a pivot-based distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorting by this key partitions the vectors
into annuli around the pivots, and each annulus into pages. The triangle inequality gives an upper bound on a query's
score in any annulus or page. Each query probes the annuli in descending order of bound, in progressively larger passes,
and prunes every annulus and page whose bound is below its current k-th best score. The choice of pivots affects only
pruning efficiency, never the results.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from billsieve.llm.frames import project, stored
from billsieve.operators.joins import prevent_broadcast

_PAGE_SCHEMA = "annulus bigint, pivot bigint, near double, far double, norm double, ids binary, vectors binary"
_PROBE_SCHEMA = "annulus bigint, query_ids binary, queries binary, floors binary"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_RING_COLUMNS = ("pivot", "near", "far", "norm")

_INITIAL_ANNULI = 2
_EXPANSION_FACTOR = 32
_QUERIES_PER_BLOCK = 1_024
_BOUNDS_PER_BATCH = 1 << 21
_KMEANS_ITERATIONS = 5
# Bounds are computed as doubles. This tolerance, relative to the squared norms, covers their rounding error.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Pivots, materialized pages, and annulus metadata with at most (pivots + partitions) entries."""

    pivots: np.ndarray
    annuli: dict[str, np.ndarray]
    pages: DataFrame


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    values = embedding.cast("array<double>")
    all_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    return when(all_finite, transform(values, lambda value: floor(scale * value)))


def build_index(
    vectors: DataFrame,
    pivots: int = 32,
    sample_size: int = 10_000,
    page_size: int = 1_024,
) -> PivotIndex:
    """Index all integer ``(vec_id, vector)`` rows. Only pivot fitting uses a sample, of up to ``sample_size`` rows.

    Rows with a null id or vector are dropped. Shorter vectors, including empty ones, are zero-padded. A vector whose
    norm could overflow a 64-bit score is rejected.
    """
    vectors = _select_valid_vectors(vectors)
    num_rows, dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    dims = dims or 1
    id_hash = xxhash64("vec_id")
    sample = (
        vectors.filter(pmod(id_hash, lit(num_rows // sample_size + 1)) == 0)
        .orderBy(id_hash)
        .limit(sample_size)
    )
    centroids = _fit_pivots(
        _to_matrix(sample.toArrow()["vector"].combine_chunks(), dims), pivots
    )

    def assign_pivots(values: pa.Array) -> pa.Array:
        distances = _pairwise_distances(_to_matrix(values, dims), centroids)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
        )

    key = arrow_udf(assign_pivots, "struct<pivot: bigint, distance: double>")("vector")
    # Include the id in the sort key so that duplicates of one vector can be spread across multiple annuli.
    ordered = (
        vectors.withColumn("key", key)
        .select("key.*", "vec_id", "vector")
        .orderBy("pivot", "distance", "vec_id")
    )
    ordered = ordered.withColumn(
        "annulus", spark_partition_id().cast("bigint") * len(centroids) + col("pivot")
    )
    pages = stored(
        ordered.mapInArrow(partial(_paginate, dims, page_size), _PAGE_SCHEMA)
    )
    extent_aggs = (
        F.min("near").alias("near"),
        F.max("far").alias("far"),
        F.max("norm").alias("norm"),
    )
    annuli = (
        pages.groupBy("annulus", "pivot").agg(*extent_aggs).toArrow().sort_by("annulus")
    )
    return PivotIndex(
        centroids,
        {name: annuli[name].to_numpy() for name in annuli.column_names},
        pages,
    )


def search(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` inner products per ``(vec_id, vector)`` query as ``(query_id, rank, vec_id, score)``.

    Ties go to the smaller id, and rows with the query's own id are excluded. If there are fewer than ``k`` candidates,
    all are returned; an empty index or query set yields no rows. Duplicate index rows can be returned more than once,
    whereas queries are deduplicated by id, keeping the greatest vector. Queries are shuffled in blocks and are never
    broadcast.
    """
    queries = stored(
        _select_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.max("vector").alias("vector"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k = project(
        queries.limit(0),
        "query_id",
        rank=lit(0),
        vec_id=col("query_id"),
        score=col("query_id"),
    )
    probe_start, probe_end = 0, _INITIAL_ANNULI
    while probe_start < len(index.annuli["annulus"]):
        thresholds = project(
            top_k.filter(col("rank") == k),
            "query_id",
            floor=col("score").cast("double"),
        )
        with_thresholds = queries.join(thresholds, "query_id", "left").fillna(
            {"floor": float("-inf")}
        )
        probes = with_thresholds.mapInArrow(
            partial(
                _route_queries,
                index.pivots,
                index.annuli,
                slice(probe_start, probe_end),
            ),
            _PROBE_SCHEMA,
        )
        probed_pages = probes.join(prevent_broadcast(index.pages), "annulus")
        candidates = probed_pages.mapInArrow(
            partial(_score_pages, index.pivots, k), _MATCH_SCHEMA
        ).unionByName(top_k.drop("rank"))
        top_k = stored(
            candidates.withColumn("rank", rank)
            .filter(col("rank") <= k)
            .select(top_k.columns)
        )
        probe_start = probe_end
        probe_end = probe_end * _EXPANSION_FACTOR
    return top_k


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()


def _to_matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dims`` components."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix[:, :dims]


def _to_bytes(values: np.ndarray) -> bytes:
    if values.dtype.kind == "i":
        values = values.astype(
            np.min_scalar_type(min(int(values.min()), -int(values.max()) - 1))
        )
    with io.BytesIO() as buffer:
        np.save(buffer, values)
        return buffer.getvalue()


def _from_bytes(content: pa.BinaryScalar) -> np.ndarray:
    values = np.load(io.BytesIO(content.as_py()))
    return values.astype(np.int64) if values.dtype.kind == "i" else values


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using float64 if every partial sum is representable, else int64."""
    score_bound = np.sqrt(
        _squared_norms(left).max(initial=0) * _squared_norms(right).max(initial=0)
    )
    if score_bound < 2**52:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    if score_bound >= 2**63:
        raise OverflowError(
            "These vectors are too long for scores of 64 bits; quantize them with a smaller scale."
        )
    return left @ right.T


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.sqrt(_squared_norms(left - row.astype(np.float64))) for row in right],
        axis=1,
    )


def _fit_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Return the sample's k-means centroids rounded to integers, or the origin if the sample is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]), np.int64)
    unique_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    centroids = sample[unique_indices[:pivots]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.stack(
            [
                sample[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids.round().astype(np.int64)


def _score_upper_bounds(
    queries: np.ndarray, distance: np.ndarray, inner_radius, outer_radius, max_norm
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given its ``distance`` to the annulus pivot.

    Every vector ``v`` in the annulus is at least ``min_distance`` from the query ``q``, and
    ``2 * dot(q, v) = |q|^2 + |v|^2 - |q - v|^2``.
    """
    min_distance = np.maximum(
        np.maximum(distance - outer_radius, inner_radius - distance), 0
    )
    return (
        (_squared_norms(queries)[:, None] + np.square(max_norm))
        * (1 + _BOUND_TOLERANCE)
        - np.square(min_distance)
    ) / 2


def _paginate(
    dims: int, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, sizes = np.unique(
            batch["annulus"].to_numpy(), return_index=True, return_counts=True
        )
        for annulus_start, annulus_end in zip(starts, starts + sizes):
            for page_start in range(annulus_start, annulus_end, page_size):
                rows = batch.slice(
                    page_start, min(page_size, annulus_end - page_start)
                ).sort_by("vec_id")
                vectors = _to_matrix(rows["vector"], dims)
                distances = rows["distance"].to_numpy()
                page = {
                    "annulus": rows["annulus"][0].as_py(),
                    "pivot": rows["pivot"][0].as_py(),
                    "near": distances.min(),
                    "far": distances.max(),
                    "norm": np.sqrt(_squared_norms(vectors).max()),
                    "ids": _to_bytes(rows["vec_id"].to_numpy()),
                    "vectors": _to_bytes(vectors),
                }
                yield pa.RecordBatch.from_pylist([page])


def _route_queries(
    pivots: np.ndarray,
    annuli: dict[str, np.ndarray],
    turn: slice,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of the queries that must probe each annulus in this pass.

    ``turn`` selects a slice of each query's ranked annuli. Those whose bound is below its score threshold are pruned.
    """
    pivot_ids, inner_radius, outer_radius, max_norm = (
        annuli[name] for name in _RING_COLUMNS
    )

    def build_probe_mask(queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        distance = _pairwise_distances(queries, pivots)[:, pivot_ids]
        bounds = _score_upper_bounds(
            queries, distance, inner_radius, outer_radius, max_norm
        )
        in_current_pass = np.zeros(bounds.shape, bool)
        np.put_along_axis(
            in_current_pass, np.lexsort((distance, -bounds))[:, turn], True, axis=1
        )
        return in_current_pass & (bounds >= thresholds[:, None])

    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            rows = batch.slice(start, _QUERIES_PER_BLOCK)
            queries, thresholds = (
                _to_matrix(rows["vector"], pivots.shape[1]),
                rows["floor"].to_numpy(),
            )
            chunks = np.array_split(
                np.arange(len(rows)),
                len(rows) * len(pivot_ids) // _BOUNDS_PER_BATCH + 1,
            )
            probe_mask = np.vstack(
                [
                    build_probe_mask(queries[chunk], thresholds[chunk])
                    for chunk in chunks
                ]
            )
            columns = {
                "query_ids": rows["query_id"].to_numpy(),
                "queries": queries,
                "floors": thresholds,
            }
            for annulus in np.flatnonzero(probe_mask.any(axis=0)):
                block = {
                    name: [_to_bytes(values[probe_mask[:, annulus]])]
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    {"annulus": annuli["annulus"][[annulus]], **block}
                )


def _score_pages(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each (query block, page) pair and yield the candidates that can still be in a query's top ``k``."""
    for batch in batches:
        for i in range(len(batch)):
            pivot_id, inner_radius, outer_radius, max_norm = (
                batch[name][i].as_py() for name in _RING_COLUMNS
            )
            query_ids, queries, thresholds = (
                _from_bytes(batch[name][i])
                for name in ("query_ids", "queries", "floors")
            )
            is_active = (
                _score_upper_bounds(
                    queries,
                    _pairwise_distances(queries, pivots[[pivot_id]]),
                    inner_radius,
                    outer_radius,
                    max_norm,
                )[:, 0]
                >= thresholds
            )
            if not is_active.any():
                continue
            query_ids = query_ids[is_active]
            thresholds = thresholds[is_active]
            vec_ids = _from_bytes(batch["ids"][i])
            scores = _inner_products(
                queries[is_active], _from_bytes(batch["vectors"][i])
            )
            is_self_match = query_ids[:, None] == vec_ids
            scores[is_self_match] = np.iinfo(np.int64).min
            kth_idx = max(len(vec_ids) - k, 0)
            kth_score = np.partition(scores, kth_idx, axis=1)[:, [kth_idx]]
            # Pages are sorted by id, so keeping the first ties for the k-th score keeps the smallest ids.
            is_tied = scores == kth_score
            is_candidate = (
                ((scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= k))
                & (scores >= thresholds[:, None])
                & ~is_self_match
            )
            query_idx, vec_idx = np.nonzero(is_candidate)
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": vec_ids[vec_idx],
                    "score": scores[query_idx, vec_idx],
                }
            )
