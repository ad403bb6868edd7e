"""An exact substring join ("name contains fragment") implemented as an equi-join to avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    contains,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from billsieve.functions.nested import number_array
from billsieve.operators.joins import join_lookup, prevent_broadcast
from billsieve.operators.parallelism import prevent_aqe_coalescing
from billsieve.session import checkpoint
from billsieve.sources.tables import observe_counts

NGRAM_LENGTH = 16

_FILTER_SLOTS = 1 << 22


def join_on_substring(
    asked: DataFrame, rows: DataFrame, name: Column, *aggregates: Column
) -> DataFrame:
    """Add to each ``asked`` row the aggregates over the ``rows`` whose ``name`` contains its ``fragment``.

    Matching is literal, and the aggregates are null where no name matches or the fragment is null.

    Names are split into n-grams of at most ``NGRAM_LENGTH`` characters, so the cost is linear in their length. Fragments
    within that limit match an n-gram directly. These n-grams are aggregated before the join, so one that occurs in
    every name costs only one row per task. Longer fragments are checked against the names containing their rarest n-gram.
    """
    length = F.length("fragment")
    asked, fragment_stats = observe_counts(
        asked,
        short=count_if(length <= NGRAM_LENGTH),
        lengths=collect_set(when(length <= NGRAM_LENGTH, length)),
        long_pieces=F.sum(when(length > NGRAM_LENGTH, length - NGRAM_LENGTH + 1)),
    )
    asked = checkpoint(asked)
    fragments = asked.select("fragment")
    names = prevent_aqe_coalescing(rows).withColumn("_name", name)

    short_fragments = fragments.filter(length <= NGRAM_LENGTH).withColumnRenamed(
        "fragment", "_piece"
    )
    name_ngrams = _among(
        _explode_ngrams(names, "_name", fragment_stats.get["lengths"]),
        short_fragments,
        fragment_stats.get["short"],
    )
    matches = name_ngrams.withColumnRenamed("_piece", "fragment")
    if fragment_stats.get["long_pieces"]:
        fragment_ngrams = _explode_ngrams(
            fragments.filter(length > NGRAM_LENGTH).distinct(),
            "fragment",
            [NGRAM_LENGTH],
        )
        candidates, candidate_stats = observe_counts(
            _among(
                _explode_ngrams(names, "_name", [NGRAM_LENGTH]),
                fragment_ngrams,
                fragment_stats.get["long_pieces"],
            )
        )
        candidates = checkpoint(candidates)
        matches = (
            matches.unionByName(_find_containing_names(fragment_ngrams, candidates))
            if candidate_stats.get["rows"]
            else matches
        )
    return join_lookup(
        asked,
        prevent_broadcast(matches.groupBy("fragment").agg(*aggregates)),
        ["fragment"],
    )


def _explode_ngrams(rows: DataFrame, text: str, lengths: Sequence[int]) -> DataFrame:
    """Explode the ``text`` column into one row per distinct n-gram (``_piece``) of the given ``lengths``."""
    length = col("_length")
    ngrams = transform(
        sequence(lit(1), F.length(text) - length + 1),
        lambda start: substr(text, start, length),
    )
    return (
        rows.withColumn("_length", explode(number_array(lengths, "int")))
        .filter(length <= F.length(text))
        .select(*rows.columns, explode(array_distinct(ngrams)).alias("_piece"))
    )


def _among(ngrams: DataFrame, query_ngrams: DataFrame, query_count: int) -> DataFrame:
    """Drop most n-grams absent from ``query_ngrams`` before the shuffle, unless ``query_count`` exceeds the filter size.

    The broadcast filter holds hash bucket IDs, so it is bounded at about four million integers.
    """
    if query_count > _FILTER_SLOTS:
        return ngrams
    bucket = pmod(F.hash("_piece"), lit(_FILTER_SLOTS))
    return ngrams.join(
        broadcast(query_ngrams.select(bucket.alias("_slot"))),
        bucket == col("_slot"),
        "left_semi",
    )


def _find_containing_names(
    fragment_ngrams: DataFrame, name_ngrams: DataFrame
) -> DataFrame:
    """Find the names that contain each long fragment, using the fragment's rarest n-gram as the join key."""
    frequencies = join_lookup(
        fragment_ngrams,
        prevent_broadcast(name_ngrams.groupBy("_piece").count()),
        ["_piece"],
    )
    rarest_ngram = F.min(struct(coalesce("count", lit(0)), "_piece"))["_piece"].alias(
        "_piece"
    )
    candidates = join_lookup(
        name_ngrams,
        prevent_broadcast(frequencies.groupBy("fragment").agg(rarest_ngram)),
        ["_piece"],
        "inner",
    )
    return candidates.filter(contains("_name", "fragment")).drop("_piece")
