"""Near-duplicate detection using SimHash and a pivot distance table.

Each row of the table holds a fingerprint's Hamming distance to 64 fixed pivot fingerprints. By the triangle
inequality, the difference between two rows in any column is a lower bound on the distance between their fingerprints.
Candidate pairs are pruned by their largest column difference, and only the remaining pairs are compared bit by bit.

The table also provides blocking keys. The first pivot is zero, and each of the next 32 differs from it in one two-bit
field. The distance to such a pivot minus the distance to the first depends only on that field, so close fingerprints
agree in all but a few of these coordinates. With the coordinates split into groups, they share a cell (a bucket of
candidates) for some choice of ignored groups. Oversized cells are also searched exactly, around their own pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    struct,
    to_json,
    transform,
)

from billsieve.functions.nested import number_array
from billsieve.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    pack_columns,
    project,
    stored,
    unpack_columns,
)
from billsieve.operators.components import find_connected_components
from billsieve.operators.first_rows import first_row_per_key
from billsieve.operators.joins import (
    join_lookup,
    join_lookups_salted,
    prevent_broadcast,
)
from billsieve.sources.tables import observe_counts

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_CELLS_PER_BATCH = 1_000
_GROUPS_PER_CELL = 4

_BIT_FIELD_MASKS = [0b11 << shift for shift in range(0, 64, 2)]
# Rows of a Hadamard matrix, with a pairwise Hamming distance of 32.
_DISTANT_PIVOTS = [
    sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
    for row in range(1, 62, 2)
]
_PIVOTS = np.array([0, *_BIT_FIELD_MASKS, *_DISTANT_PIVOTS], np.uint64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint, setting each bit that is set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle's words are joined by a single space. Text shorter than a shingle is
    treated as one shingle; text that is null or has no words hashes to 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(content.as_py() or b"", shingle_words) for content in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return arrow_udf(hash_texts, "bigint")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the minimum
    id in the connected component, including the document's own, or null if all its ids are null. Texts that are null
    or have no words form an ordinary group. Duplicate rows are preserved, and empty input yields no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    min_ids = _min_order_per_group(fingerprints, col("doc_id"), max_distance)
    grouped = join_lookups_salted(fingerprints, "doc", (min_ids, ["fingerprint"]))
    return project(grouped, "doc_id", "fingerprint", component_id=col("first"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document of each :func:`near_duplicate_groups` group, as a single row even if duplicated."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    doc_counts = fingerprints.groupBy("fingerprint", *DOC_KEY).agg(
        F.count("*").alias("copies")
    )
    first_docs = _min_order_per_group(
        doc_counts, struct(*DOC_KEY, "copies"), max_distance
    )
    canonical_keys, observation = observe_counts(
        first_docs.select("first.*").distinct(), repeated=count_if(col("copies") > 1)
    )
    retained = join_lookup(
        pack_columns(docs, **doc_key_columns()),
        stored(canonical_keys.drop("copies")),
        DOC_KEY,
        "left_semi",
    )
    return unpack_columns(
        first_row_per_key(retained, DOC_KEY, to_json("row"))
        if observation.get["repeated"]
        else retained
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_cell_size: int = 128
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return ``(fingerprint, component)`` for those linked to another.

    A fingerprint in a cell with more than ``max_cell_size`` members is reassigned to every point within half of
    ``max_distance``: linked fingerprints share such a point, and few fingerprints can be that close to any one point.
    No links are missed, and tasks emit one row per linked fingerprint rather than one per pair.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4.")

    def compute_cells(values: pa.Array) -> pa.Array:
        cells = _assign_cells(_pivot_distances(values.to_numpy()), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    cell = explode(
        arrow_udf(compute_cells, "array<bigint>").asNondeterministic()("fingerprint")
    )
    assigned = stored(project(fingerprints, "fingerprint", cell=cell))
    shared_cells = (
        assigned.groupBy("cell")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    assigned = stored(
        join_lookups_salted(
            assigned,
            "fingerprint",
            (prevent_broadcast(shared_cells), ["cell"]),
            how="inner",
        )
    )

    is_oversized = col("members") > max_cell_size
    masks = number_array(_hamming_ball_masks(max_distance), "bigint")
    hamming_ball = transform(masks, lambda mask: mask.bitwiseXOR(col("fingerprint")))
    reassigned = project(
        assigned.filter(is_oversized).select("fingerprint").distinct(),
        "fingerprint",
        cell=explode(hamming_ball),
    )
    cells = (
        assigned.filter(~is_oversized).drop("members").union(reassigned).groupBy("cell")
    )
    cells = (
        cells.agg(collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .drop("cell")
    )
    edges = cells.mapInArrow(
        partial(_link_cells, max_distance), "node bigint, key bigint"
    )
    return find_connected_components(stored(edges)).withColumnRenamed(
        "node", "fingerprint"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stored(
        project(
            docs,
            "doc_id",
            **doc_key_columns(),
            fingerprint=fingerprint(col("text"), shingle_words),
        )
    )


def _min_order_per_group(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with the minimum ``sort_key`` of its connected component as ``first``."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    linked = stored(
        link_fingerprints(distinct, max_distance).join(distinct, "fingerprint")
    )
    component_mins = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    linked = join_lookups_salted(
        linked.drop("first"), "fingerprint", (component_mins, ["component"])
    )
    return project(
        distinct.join(linked, "fingerprint", "left"),
        "fingerprint",
        first=coalesce("lowest", "first"),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
    return np.stack(
        [np.bitwise_count(fingerprints.view(np.uint64) ^ pivot) for pivot in _PIVOTS],
        axis=1,
    ).view(np.int8)


def _assign_cells(distances: np.ndarray, max_distance: int) -> np.ndarray:
    """Compute a cell id per row and choice of ignored groups. Each coordinate uses two bits: 0-2, or 3 if ignored."""
    coordinates = (
        distances[:, 1 : len(_BIT_FIELD_MASKS) + 1] - distances[:, :1]
    ) // 2 + 1
    packed = (
        coordinates.astype(np.uint64) << np.arange(0, 64, 2, dtype=np.uint64)
    ).sum(axis=1, dtype=np.uint64)
    num_groups = max_distance + _GROUPS_PER_CELL
    ignore_masks = [
        sum(masks)
        for masks in combinations(
            [sum(_BIT_FIELD_MASKS[g::num_groups]) for g in range(num_groups)],
            max_distance,
        )
    ]
    return (packed[:, None] | np.array(ignore_masks, np.uint64)).view(np.int64)


def _hamming_ball_masks(max_distance: int) -> list[int]:
    """Return all XOR masks that flip at most ``ceil(max_distance / 2)`` bits."""
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N index array of linked pairs that share a cell, scanning cells by distance to the first pivot."""
    distances = _pivot_distances(fingerprints)
    sort_keys = cell_ids * 256 + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    active = np.arange(len(order))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        active = active[active + offset < len(order)]
        active = active[sort_keys[active + offset] - sort_keys[active] <= max_distance]
        if not len(active):
            return np.hstack(pairs)
        left = order[active]
        right = order[active + offset]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        pairs.append(np.stack([left[is_match], right[is_match]]))


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked fingerprint with the minimum of its connected component within the current batch of cells."""
    for batch in batches:
        for start in range(0, len(batch), _CELLS_PER_BATCH):
            cells = batch["members"].slice(start, _CELLS_PER_BATCH)
            fingerprints = cells.flatten().to_numpy()
            cell_ids = np.repeat(
                np.arange(len(cells)), cells.value_lengths().to_numpy()
            )
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            left, right = node_indices[
                _find_close_pairs(fingerprints, cell_ids, max_distance)
            ]
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(root, left, root[right])
                np.minimum.at(root, right, root[left])
                root = root[root]
            linked = np.union1d(left, right)
            yield pa.record_batch({"node": nodes[linked], "key": nodes[root[linked]]})
