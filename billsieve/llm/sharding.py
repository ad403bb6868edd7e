"""Range partitioning into shards of nearly equal byte size, using histogram sort.

Probe keys divide the sort key range into bins, and one pass over a narrow table of keys and sizes computes exact row
and byte counts per bin. Bins containing a target splitter are refined until every splitter is close enough to a bin
boundary. Only then are the documents shuffled, once. The number of bins scales with task count, not data size.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from billsieve.functions.nested import number_array
from billsieve.llm.frames import pack_columns, project, stored, unpack_columns
from billsieve.operators.parallelism import shuffle_partitions
from billsieve.sources.tables import write_table

_ID_BITS = 24
_TIE_BITS = 60
# Minimum and maximum key, without and with the tie-breaking salt bits.
_KEY_SPANS = {
    "bigint": (-(2**63), 2**63 - 1),
    "decimal(38,0)": (-(2**63) << _TIE_BITS, (2**63 << _TIE_BITS) - 1),
}
_FIRST_PROBES_PER_RANGE = 4
_PROBES_PER_BIN = 64
# Range boundaries within a shard only balance task load, so they may be off by this fraction of a range.
_RANGE_TOLERANCE = 0.25


class _HistogramBin(NamedTuple):
    """Minimum key, maximum key, row count and total size of the rows between two probes."""

    low: int
    high: int
    rows: int
    size: int


class _RangeBoundaries(NamedTuple):
    """The start key of each range after the first, the row offset of each range, and the hot keys to split."""

    splitters: list[int]
    rows_before: list[int]
    hot_keys: list[int]


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte. Null text has size 1."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def content_key() -> Column:
    """Return a pseudo-random sort key that keeps identical texts adjacent and breaks ties by hashed document id."""
    text_bits = shiftleft(xxhash64("text"), _ID_BITS)
    return text_bits + shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort documents by a bigint ``key`` and add ``size``, ``shard`` and ``slot`` (consecutive from 0 per shard).

    Each shard boundary is within ``tolerance`` (a fraction of a shard's bytes) of its ideal position, or as close as
    whole rows allow. By default, identical texts share a shard unless the tolerance requires splitting them. Each
    shard is divided into enough ranges to keep all tasks busy, and each range's first slot comes from the histogram.

    Rows with equal keys, such as duplicate rows, are adjacent. They are split if a boundary must fall among them, so
    a hot key skews neither a shard nor a task. A null key is treated as 0, and null or empty text has size 1. With
    too few documents some shards stay empty; empty input yields no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = content_key() if key is None else coalesce(key.cast("bigint"), lit(0))
    ranges_per_shard = math.ceil(shuffle_partitions(docs.sparkSession) / num_shards)
    keyed = pack_columns(docs, key=key, size=text_size())
    splitters, row_offsets, hot_keys = _find_ranges(
        keyed, num_shards, ranges_per_shard, tolerance
    )
    if hot_keys:
        keyed = _salt_hot_keys(keyed, hot_keys)
        splitters, row_offsets, _ = _find_ranges(
            keyed, num_shards, ranges_per_shard, tolerance
        )
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    with_range = keyed.withColumn("range", _search_sorted(splitters, _key_type(keyed)))
    position = (
        row_number().over(Window.partitionBy("range").orderBy("key", "row.doc_id")) - 1
    )
    return unpack_columns(
        with_range.repartitionById(num_shards * ranges_per_shard, "range"),
        size=col("size"),
        shard=floor(col("range") / ranges_per_shard).cast("int"),
        slot=get(number_array(first_slots, "bigint"), "range") + position,
    )


def write_shards(
    docs: DataFrame, out_dir: str, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Write the ``shards`` table as Parquet, partitioned by shard, and return the written table."""
    return write_table(
        assign_shards(docs, num_shards, tolerance=tolerance),
        out_dir,
        "shards",
        apart_by="shard",
    )


def _salt_hot_keys(keyed: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Widen all keys and salt the hot ones with hashes of the document and, to separate duplicates, the row id.

    Salted rows are materialized so that every pass and every task retry sees the same salt.
    """
    is_hot = col("key").isin(hot_keys)
    half_bits = _TIE_BITS // 2
    doc_salt = shiftrightunsigned(xxhash64("row.doc_id", "row.text"), 64 - half_bits)
    row_salt = shiftrightunsigned(
        xxhash64(monotonically_increasing_id()), 64 - half_bits
    )
    hot_rows = stored(
        keyed.filter(is_hot).withColumn(
            "tie", shiftleft(doc_salt, half_bits) + row_salt
        )
    )
    salted = keyed.filter(~is_hot).withColumn("tie", lit(0)).union(hot_rows)
    return project(
        salted,
        "row",
        "size",
        key=col("key").cast("decimal(38,0)") * (1 << _TIE_BITS) + col("tie"),
    )


def _key_type(keyed: DataFrame) -> str:
    return keyed.schema["key"].dataType.simpleString()


def _search_sorted(boundaries: Sequence[int], key_type: str) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``key``, using binary search."""
    boundary_array = number_array(boundaries, key_type)
    key = col("key")
    steps = number_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _compute_histogram(
    sizes: DataFrame, key_spans: Sequence[tuple[int, int]], num_probes: int
) -> list[_HistogramBin]:
    """Split each of the sorted ``(low, high)`` key spans into equal-width bins and aggregate the rows per bin."""
    boundaries, excluded_bins = [], set()
    for low, high in key_spans:
        excluded_bins.add(len(boundaries))
        boundaries += sorted(
            {
                low + (high - low + 1) * step // num_probes
                for step in range(num_probes + 1)
            }
        )
    excluded_bins.add(len(boundaries))
    key_type = _key_type(sizes)
    bins = sizes.groupBy(
        _search_sorted(
            [b for b in boundaries if b <= _KEY_SPANS[key_type][1]], key_type
        ).alias("cell")
    )
    bin_stats = bins.agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size")
    ).collect()
    return [
        _HistogramBin(*map(int, stats))
        for bin_index, *stats in bin_stats
        if bin_index not in excluded_bins
    ]


def _find_ranges(
    keyed: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> _RangeBoundaries:
    """Refine the key histogram until every boundary is within tolerance or falls in a single-key bin."""
    sizes = stored(keyed.select("key", "size"))
    num_ranges = num_shards * ranges_per_shard
    bins = sorted(
        _compute_histogram(
            sizes, [_KEY_SPANS[_key_type(sizes)]], _FIRST_PROBES_PER_RANGE * num_ranges
        )
    )
    while True:
        byte_offsets = list(accumulate((b.size for b in bins), initial=0))
        total_bytes, split_indices, oversized_bins = byte_offsets[-1], [], set()
        for range_index in range(1, num_ranges if bins else 0):
            target = total_bytes * range_index / num_ranges
            max_error = total_bytes * (
                _RANGE_TOLERANCE / num_ranges
                if range_index % ranges_per_shard
                else tolerance / num_shards
            )
            bin_index = bisect_right(byte_offsets, target) - 1
            error, nearest = min(
                (abs(byte_offsets[i] - target), i) for i in (bin_index, bin_index + 1)
            )
            if error > max_error and bins[bin_index].rows > 1:
                oversized_bins.add(bins[bin_index])
            if nearest < len(bins):
                split_indices.append(nearest)
        bins_to_refine = {b for b in oversized_bins if b.low < b.high}
        if not bins_to_refine:
            row_offsets = list(accumulate((b.rows for b in bins), initial=0))
            hot_keys = [b.low for b in oversized_bins]
            return _RangeBoundaries(
                [bins[i].low for i in split_indices],
                [0, *(row_offsets[i] for i in split_indices)],
                hot_keys,
            )
        refined_bins = _compute_histogram(
            sizes, [(b.low, b.high) for b in sorted(bins_to_refine)], _PROBES_PER_BIN
        )
        bins = sorted([*(b for b in bins if b not in bins_to_refine), *refined_bins])
