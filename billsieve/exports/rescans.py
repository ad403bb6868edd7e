"""Detect near-duplicate invoice files by vendor, buyer and line items rather than by invoice number.

Two files match if they have the same vendor and buyer and their item sets have a Jaccard similarity of at least 0.5.
To avoid comparing files pairwise, those that differ only in items that no other file has form an equivalence class,
whose members all have the same matches. Candidate class pairs are found by prefix filtering on their rarest items.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    lower,
    md5,
    min_by,
    row_number,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from billsieve.exports.cleaning import clean_lines
from billsieve.functions.money import null_as_zero
from billsieve.operators.components import find_connected_components
from billsieve.operators.first_rows import first_row_per_key
from billsieve.operators.joins import join_lookup, join_lookups_salted
from billsieve.session import new_folder
from billsieve.sources.schemas import LINE_NUMERIC_FIELDS
from billsieve.sources.tables import write_table

_ITEM_COLUMNS = ("description", *LINE_NUMERIC_FIELDS)
_SIGNATURE_COLUMNS = ["items", "shared", "low", "high"]

Materializer = Callable[[DataFrame], DataFrame]


def find_rescan_groups(lines: DataFrame) -> DataFrame:
    """Group matching files into connected components.

    Returns each file that has a match, with its group's first file, the group size and its number of direct matches.
    """
    materialize = partial(
        write_table, folder=new_folder(lines.sparkSession), name="rescans"
    )
    headers = lines.select(
        "file_name", "row_no", "invoice_number", "vendor_name", "buyer_name"
    )
    parties_hash = _digest(lower("vendor_name"), lower("buyer_name")).alias("parties")
    headers = clean_lines(first_row_per_key(headers, ["file_name"], "row_no"))
    files = materialize(
        headers.select(
            "file_name", col("row_no").alias("file"), "invoice_number", parties_hash
        )
    )

    members, classes, class_items = _build_equivalence_classes(
        lines, files, materialize
    )
    edges = materialize(_find_similar_pairs(class_items))
    both_endpoints = inline(
        array(_edge_endpoint("one", "other"), _edge_endpoint("other", "one"))
    )
    endpoints = edges.select(struct("one", "other").alias("key"), both_endpoints)
    components = find_connected_components(endpoints.select("node", "key"))
    inter_class_matches = (
        endpoints.groupBy("node")
        .agg(F.sum("partners").alias("outside"))
        .join(components, "node")
    )

    intra_class_matches = when(
        _meets_jaccard_threshold(col("shared"), col("items"), col("items")),
        col("files") - 1,
    ).otherwise(0)
    class_groups = classes.join(
        inter_class_matches.withColumnRenamed("node", "class"), "class", "left"
    ).select(
        "class",
        coalesce("component", "class").alias("group"),
        (intra_class_matches + null_as_zero("outside")).alias("direct_links"),
    )
    matched_files = join_lookups_salted(
        members,
        "file",
        (class_groups.filter("direct_links > 0"), ["class"]),
        how="inner",
    )
    matched_files = materialize(matched_files.join(files, "file"))
    group_stats = matched_files.groupBy("group").agg(
        min_by("file_name", "file").alias("first_file"), count("*").alias("group_size")
    )
    enriched = join_lookups_salted(matched_files, "file", (group_stats, ["group"]))
    return enriched.select(
        "file_name", "invoice_number", "first_file", "group_size", "direct_links"
    )


def _digest(*columns: Column | str) -> Column:
    """Hash the columns into a compact, null-safe key for equality comparisons."""
    return unhex(md5(to_json(struct(*columns))))


def _meets_jaccard_threshold(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    return 2 * intersection_size >= left_size + right_size - intersection_size


def _edge_endpoint(node_col: str, neighbour_col: str) -> Column:
    return struct(
        col(node_col).alias("node"), col(f"{neighbour_col}_files").alias("partners")
    )


def _build_equivalence_classes(
    lines: DataFrame, files: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the file-to-class mapping, the classes, and their shared items ranked rarest first (``place``).

    Only files that share at least half of their items with other files are assigned a class.
    """
    priced_lines = clean_lines(lines.select("file_name", *_ITEM_COLUMNS)).filter(
        "unit_price IS NOT NULL OR amount IS NOT NULL"
    )
    items = materialize(
        priced_lines.select(
            "file_name",
            _digest(lower("description"), *LINE_NUMERIC_FIELDS).alias("item"),
        ).distinct()
    )
    items = join_lookups_salted(items, "item", (files, ["file_name"]))
    items = materialize(items.select("file", _digest("parties", "item").alias("item")))
    item_frequencies = (
        items.groupBy("item").agg(count("*").alias("holders")).filter("holders > 1")
    )
    items = materialize(
        join_lookups_salted(items, "file", (item_frequencies, ["item"]))
    )

    is_shared = isnotnull("holders")
    low_hash, high_hash = (
        bit_xor(when(is_shared, xxhash64(lit(half), "item"))).alias(half)
        for half in ("low", "high")
    )
    signatures = items.groupBy("file").agg(
        count("*").alias("items"), count("holders").alias("shared"), low_hash, high_hash
    )
    signatures = materialize(signatures.filter("2 * shared >= items"))
    classes = materialize(
        signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
            F.min("file").alias("class"), count("*").alias("files")
        )
    )
    members = materialize(
        join_lookups_salted(signatures, "file", (classes, _SIGNATURE_COLUMNS)).select(
            "file", "class"
        )
    )

    # Items unique to one file are the rarest and rank first, so offset the shared items' ranks by their count.
    frequency_window = Window.partitionBy("class").orderBy("holders", "item")
    item_rank = col("items") - col("shared") + row_number().over(frequency_window)
    class_items = (
        items.filter(is_shared)
        .withColumnRenamed("file", "class")
        .join(classes, "class")
    )
    return (
        members,
        classes,
        materialize(
            class_items.select(
                "class", "files", "items", "item", item_rank.alias("place")
            )
        ),
    )


def _find_similar_pairs(class_items: DataFrame) -> DataFrame:
    """Return the class pairs that meet the Jaccard threshold, where ``one`` has no more items than ``other``.

    Uses prefix filtering: a match requires at least two thirds of the smaller item set and half of the larger, so
    their rarest common item ranks within the first third of the smaller set and the first half of the larger.
    """

    def alias_join_side(side: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "item",
            f"class AS {side}",
            f"files AS {side}_files",
            f"items AS {side}_items",
        )

    smaller_prefixes = alias_join_side(
        "one", class_items.filter("3 * (place - 1) <= items")
    )
    larger_prefixes = alias_join_side(
        "other", class_items.filter("2 * (place - 1) <= items")
    )
    is_ordered_pair = (
        "one_items < other_items OR (one_items = other_items AND one < other)"
    )
    candidate_pairs = (
        join_lookup(larger_prefixes, smaller_prefixes, ["item"], "inner")
        .filter(is_ordered_pair)
        .filter("other_items <= 2 * one_items")
    )
    candidate_pairs = candidate_pairs.drop("item").distinct()
    common_items = candidate_pairs.join(
        class_items.selectExpr("class AS one", "item"), "one"
    )
    common_items = common_items.join(
        class_items.selectExpr("class AS other", "item"), ["other", "item"], "left_semi"
    )
    intersection_sizes = common_items.groupBy(*candidate_pairs.columns).count()
    return intersection_sizes.filter(
        _meets_jaccard_threshold(col("count"), col("one_items"), col("other_items"))
    )
