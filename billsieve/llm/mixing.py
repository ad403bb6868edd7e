"""Mix sources to target weights with Pareto order sampling, using only Spark's built-in functions.

A source upsampled to 2.3 times its size first contributes two full copies of every document. The remainder is a
weighted sample without replacement, with a fixed size in words: documents are ranked by the odds of a uniform random
number divided by the odds of their inclusion probability, and the lowest ranks are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from billsieve.functions.nested import number_array
from billsieve.llm.frames import (
    pack_columns,
    project,
    stored,
    unpack_columns,
    word_count,
)
from billsieve.operators.joins import join_lookup, join_lookups_salted
from billsieve.operators.ordering import number_rows

# Ranks are log odds with a density of at most 1/4, so a fine-grained bucket holds about a millionth of a source.
_BUCKETS_PER_UNIT = (16, 1 << 18)
_PROBABILITY_EPSILON = 1e-12


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number", start=0
    )
    weight_index = (col("number") % len(weights)).cast("int")
    return project(
        sources, "source", weight=get(number_array(weights, "double"), weight_index)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    preference: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` size and each document's number of ``copies`` in the mix.

    A budget of ``share`` times the total size is allocated by the ``(source, weight)`` rows. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to the other sources. A source misses its
    target by at most half a document. ``size`` defaults to the word count. Inclusion probabilities are proportional to
    ``preference``, by default the logarithm of the size, which favours full articles over stubs.

    The random draw depends only on id, size and ``seed``, so reruns are deterministic and duplicate rows are selected
    or skipped together. Null is a valid source; a source without a positive weight is not sampled. Documents with a
    null or zero size get no copies, those with a null preference are sampled last, and empty input returns no rows.
    """
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    overrides = (
        {}
        if preference is None
        else {"preference": greatest(preference.cast("double"), lit(0.0))}
    )
    packed = pack_columns(
        docs, doc=col("doc_id"), source=col("source"), size=size, **overrides
    )
    packed = packed if overrides else packed.withColumn("preference", log1p("size"))
    doc_stats = stored(packed.drop("row"))

    quotas = stored(_compute_quotas(doc_stats, weights, share, max_copies))
    candidates = join_lookups_salted(
        doc_stats.filter("size > 0"), "doc", (quotas, ["source"])
    )
    cutoffs = _find_rank_cutoffs(
        stored(
            project(
                candidates, "source", "size", "remainder", rank=_sampling_rank(seed)
            )
        )
    )
    plan = join_lookups_salted(
        packed, "doc", (stored(join_lookup(quotas, cutoffs, ["source"])), ["source"])
    )

    extra_copy = coalesce(_sampling_rank(seed) < col("cut"), lit(True)).cast("int")
    copies = when(col("size") > 0, col("certain") + extra_copy).otherwise(0)
    return unpack_columns(
        plan,
        **{name: col(name) for name in ("size", "source_size", "target")},
        copies=copies,
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode each :func:`plan_mix` row into ``copies`` rows, with a zero-based index in ``copy``."""
    return plan.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` size, its full copies (``certain``) and the ``remainder`` to sample.

    ``rate`` is the inclusion probability per unit of preference.
    """
    # Sum as decimals so the result doesn't depend on row order.
    weighted_size = F.sum(
        (col("preference") * col("size")).try_cast("decimal(28, 6)")
    ).cast("double")
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("mass")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stored(
        join_lookup(sources, weights, ["source"]).withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )

    max_size = max_copies * col("source_size")
    target = least(
        _water_filling_level(sources, max_size, share) * col("weight"), max_size
    )
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    remainder = greatest(target - full_copies * col("source_size"), lit(0.0))
    columns = {
        "target": target,
        "certain": full_copies,
        "remainder": remainder,
        "rate": try_divide(remainder, "mass"),
    }
    return project(sources, "source", "source_size", **columns)


def _water_filling_level(sources: DataFrame, max_size: Column, share: float) -> float:
    """Return the size per unit of weight after capping sources at ``max_size`` and redistributing the excess."""
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = level * col("weight") >= max_size
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (share * total_size - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _log_odds(probability: Column) -> Column:
    clamped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return log(clamped / (1 - clamped))


def _sampling_rank(seed: int) -> Column:
    """Return a document's Pareto rank: the log of the ratio of its random odds to its inclusion odds."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc", "size"), 11) / float(2**53)
    return _log_odds(uniform) - _log_odds(col("rate") * col("preference"))


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's rank cutoff, ``cut``, below which the cumulative size is closest to the remainder.

    This avoids sorting a whole source. A coarse rank histogram finds the bucket where the cumulative size crosses the
    remainder, a finer one repeats the search within that bucket, and only the documents in the final bucket are sorted.
    """

    def sum_preceding_sizes(order_by: str) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy(order_by)) - col(
            "size"
        )

    candidates = ranked.withColumnRenamed("remainder", "left")
    for buckets_per_unit in _BUCKETS_PER_UNIT:
        bucket = floor(col("rank") * buckets_per_unit).alias("bucket")
        histogram = candidates.groupBy("source", "left", bucket).agg(
            F.sum("size").alias("size")
        )
        histogram = histogram.withColumn(
            "left", col("left") - sum_preceding_sizes("bucket")
        )
        cutoff_buckets = histogram.filter(
            (col("left") >= 0) & (col("left") < col("size"))
        ).drop("size")
        candidates = join_lookup(
            ranked.select("source", "size", "rank", bucket),
            cutoff_buckets,
            ["source", "bucket"],
            "inner",
        )

    candidates = candidates.groupBy("source", "bucket", "left", "rank").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "too_much", sum_preceding_sizes("rank") + col("size") / 2 > col("left")
    )
    cutoff = when(col("too_much"), col("rank")).otherwise(
        (col("bucket") + 1) / _BUCKETS_PER_UNIT[-1]
    )
    return candidates.groupBy("source").agg(F.min(cutoff).alias("cut"))
