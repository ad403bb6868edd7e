"""Segment words into subword pieces using a lattice built with DataFrame operations.

The substrings of each word, up to the length of the longest piece, are joined to the piece table. The matches are the
edges of the word's lattice. They are grouped by word, and the Viterbi forward pass runs as a fold over them: each
position gets the highest candidate score of its incoming edges. A second fold backtracks from the end of the word.

With log probabilities, an edge's candidate score is its own score plus the best score at its start, which gives the
most probable path. BPE scores are not additive, so the candidate score is the edge's score alone, and the edge is valid
only if the best piece ending at its split leaves its left part available to merge; see :attr:`PieceModel.table`. This
gives the same segmentation as applying the BPE merges.

Spark copies a fold's accumulator at every step, so it holds only one score per position.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    first,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from billsieve.functions.nested import number_array
from billsieve.llm.piece_model import PieceModel

_MAX_PIECES = 1_000_000
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


def segment_words(
    words: DataFrame, model: PieceModel, carried: str | None = None
) -> DataFrame:
    """Add ``ids``, the piece ids of each non-empty ``word``. Input rows must be distinct.

    All columns except ``carried`` form the grouping key. Input partitioned by a subset of that key is not shuffled.
    """
    if len(model.pieces) > _MAX_PIECES:
        raise ValueError(
            f"The piece table is broadcast and may not have more than {_MAX_PIECES} rows."
        )
    pieces = broadcast(words.sparkSession.createDataFrame(model.table))
    end, size = col("end"), col("size")
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), length("word"))))
        .withColumn(
            "size",
            explode(sequence(lit(1), least(end, lit(max(map(len, model.pieces)))))),
        )
        .withColumn("piece", substring("word", end - size + 1, size))
    )
    matches = substrings.join(pieces, "piece", "left").filter(
        col("id").isNotNull() | (size == 1)
    )

    # Build the edges before the aggregation, where codegen applies, so the aggregation only has to copy them.
    score = coalesce(
        "score", lit(pc.min(model.table["score"]).as_py() - _UNKNOWN_PENALTY)
    ).alias("score")
    anchor = (end - size + coalesce("split", lit(0))).alias("anchor")
    passthrough = {carried: when(end == 1, col(carried))} if carried else {}
    keys = [name for name in words.columns if name not in passthrough]
    edge = struct(end, size, "id", score, anchor, "low", "high").alias("edge")
    edges = matches.withColumns(passthrough).select(*keys, *passthrough, edge)
    passthrough_aggs = [
        first(name, ignorenulls=True).alias(name) for name in passthrough
    ]
    lattices = edges.groupBy(*keys).agg(
        sort_array(collect_list("edge")).alias("edges"), *passthrough_aggs
    )
    return lattices.select(
        *words.columns, _viterbi(col("word"), col("edges"), model).alias("ids")
    )


def _viterbi(word: Column, edges: Column, model: PieceModel) -> Column:
    """Return the ids on the best path through ``edges`` (sorted by end and size). Ties go to the longer edge."""

    def score_edge(edge: Column, best_scores: Column) -> Column:
        prev_score = best_scores[edge["anchor"]]
        if model.by_merges:
            return when(
                (prev_score < edge["low"]) | (prev_score >= edge["high"]), None
            ).otherwise(edge["score"])
        return prev_score + edge["score"]

    def relax(best_scores: Column, edge: Column) -> Column:
        candidate = score_edge(edge, best_scores)
        return (
            when(edge["size"] == 1, array_append(best_scores, candidate))
            .when(
                candidate > best_scores[edge["end"]],
                array_append(F.slice(best_scores, 1, edge["end"]), candidate),
            )
            .otherwise(best_scores)
        )

    def backtrack(best_scores: Column) -> Column:
        def extend_suffix(suffix: Column, edge: Column) -> Column:
            on_best_path = (edge["end"] == suffix["start"]) & (
                score_edge(edge, best_scores) == best_scores[edge["end"]]
            )
            extended = _path_suffix(
                edge["end"] - edge["size"],
                _prepend_ids(suffix["ids"], edge, word, model),
            )
            return when(on_best_path, extended).otherwise(suffix)

        return aggregate(
            reverse(edges),
            _path_suffix(length(word), array().cast("array<int>")),
            extend_suffix,
        )["ids"]

    return aggregate(edges, number_array([0.0], "double"), relax, backtrack)


def _path_suffix(start: Column, ids: Column) -> Column:
    return struct(start.alias("start"), ids.alias("ids"))


def _prepend_ids(ids: Column, edge: Column, word: Column, model: PieceModel) -> Column:
    """Prepend the edge's piece id to ``ids``, or the byte fallback ids for an out-of-vocabulary character."""
    hex_bytes = regexp_extract_all(F.hex(substring(word, edge["end"], 1)), lit(".."), 0)
    byte_ids = number_array(model.byte_ids, "int")
    fallback_ids = transform(
        hex_bytes, lambda hex_byte: byte_ids[conv(hex_byte, 16, 10).cast("int")]
    )
    return when(edge["id"].isNull(), concat(fallback_ids, ids)).otherwise(
        array_prepend(ids, edge["id"])
    )
