"""Quality filters with outlier limits fitted per language and source.

Each signal's distribution is stored as a quantile sketch: document counts in logarithmic buckets that grow by 1%,
giving quantiles with that relative accuracy. Sketches are merged by summing counts, so the limits don't depend on
partitioning, and a small group can fall back to the merged sketch of its language or of the corpus.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    create_map,
    explode,
    greatest,
    grouping,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
)

from billsieve.llm.frames import pack_columns, stored, unpack_columns
from billsieve.operators.joins import join_lookup, join_lookups_salted

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))

_GROUP_KEYS = ["lang", "source"]
_BUCKET_GROWTH = 1.01
_ZERO_THRESHOLD = 1e-6


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged when far above its group's typical range, or also below it if ``two_sided``.

    ``min_margin`` is the minimum distance from a quartile to its limit, for groups whose values are nearly constant.
    """

    name: str
    count: str
    per: str
    min_margin: float
    two_sided: bool = False

    def value(self, counts: Column) -> Column:
        """Compute the ratio from a struct of counts. The result is null if the text has no words."""
        return try_divide(counts[self.count], counts[self.per])


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_margin=1.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_margin=0.1),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", min_margin=0.5),
    Signal("echoed_words", "n_echo_words", "n_words", min_margin=0.2),
)


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, computed over the full text. All counts are 0 for null or empty text.

    In order, they count words, code points in words, ``#*$%&|<>`` characters, non-blank lines, duplicates of earlier
    non-blank lines, words covered by 8-grams that occur more than once, and words equal to the previous word.
    """

    def count_texts(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_count(text.as_py() or b"") for text in texts], np.int64
        ).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(list(counts.T), COUNT_COLUMNS)

    count_udf = arrow_udf(
        count_texts, f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>"
    )
    with_counts = pack_columns(docs, counts=count_udf(F.col("text").cast("binary")))
    return unpack_columns(
        with_counts, **{name: F.col("counts")[name] for name in COUNT_COLUMNS}
    )


def sketch_signals(
    doc_stats: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a ``(lang, source, signal, bucket, docs)`` sketch of the texts with words. Sketches merge by union."""
    values = create_map(
        *[
            col
            for signal in signals
            for col in (lit(signal.name), signal.value(struct(*COUNT_COLUMNS)))
        ]
    )
    values = doc_stats.select(
        *_GROUP_KEYS, explode(values).alias("signal", "value")
    ).filter(F.col("value").isNotNull())
    bucket = F.round(
        log(greatest("value", lit(_ZERO_THRESHOLD))) / math.log(_BUCKET_GROWTH)
    ).cast("int")
    return values.groupBy(*_GROUP_KEYS, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("docs")
    )


def fit_outlier_limits(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    spreads: float = 4.0,
    min_docs: int = 50,
) -> DataFrame:
    """Return ``(lang, source, limits)``, where ``limits`` holds a ``(low, high)`` struct for each signal.

    Each limit is ``spreads`` interquartile ranges beyond its quartile, so a clean group loses no documents and
    outliers are still detected at up to 25% contamination. A group with fewer than ``min_docs`` documents falls back
    to the limits for its language, or to the corpus limits if the language also has too few.
    """
    bucket_keys = ["signal", "bucket"]
    merged = sketches.groupingSets(
        [[*_GROUP_KEYS, *bucket_keys], ["lang", *bucket_keys], bucket_keys],
        *_GROUP_KEYS,
        *bucket_keys,
    )
    merged = merged.agg(
        F.sum("docs").alias("docs"),
        (grouping("lang") + grouping("source")).alias("level"),
    )
    sketch_window = Window.partitionBy("level", *_GROUP_KEYS, "signal")
    cumulative_share = F.sum("docs").over(sketch_window.orderBy("bucket")) / F.sum(
        "docs"
    ).over(sketch_window)

    def compute_limits(signal: Signal) -> Column:
        is_signal = F.col("signal") == signal.name
        q1, q3 = (
            F.pow(
                lit(_BUCKET_GROWTH),
                F.min(when(is_signal & (F.col("share") >= quantile), F.col("bucket"))),
            )
            for quantile in (0.25, 0.75)
        )
        margin = greatest(spreads * (q3 - q1), lit(signal.min_margin))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    doc_count = F.sum(when(F.col("signal") == signals[0].name, F.col("docs")))
    fitted = merged.withColumn("share", cumulative_share).groupBy("level", *_GROUP_KEYS)
    fitted = stored(
        fitted.agg(
            doc_count.alias("docs"),
            struct(*map(compute_limits, signals)).alias("limits"),
        )
    )

    reliable_limits = when(F.col("docs") >= min_docs, F.col("limits"))
    corpus_limits = fitted.filter("level = 2").select("limits").scalar()
    lang_limits = fitted.filter("level = 1").select(
        "lang", coalesce(reliable_limits, corpus_limits).alias("borrowed")
    )
    groups = join_lookup(fitted.filter("level = 0"), lang_limits, ["lang"])
    return groups.select(
        *_GROUP_KEYS, coalesce(reliable_limits, "borrowed").alias("limits")
    )


def add_quality_flags(
    doc_stats: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    spreads: float = 4.0,
    min_docs: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` and ``kept`` to the output of :func:`compute_quality_counts`.

    ``base_failed`` flags texts with fewer than 20 words or more than 30% of their words in repeated 8-grams, so null
    and empty texts fail. ``outliers`` lists the signals outside the inclusive limits from :func:`fit_outlier_limits`.
    ``kept`` is true if both checks pass. The text column is not required. A null language or source forms its own
    group, duplicate rows are each counted and get the same flags, and empty input yields no rows.
    """
    packed = stored(
        pack_columns(
            doc_stats,
            doc=F.col("doc_id"),
            **{name: F.col(name) for name in _GROUP_KEYS},
        )
    )
    counts = packed.select(
        *_GROUP_KEYS, *[F.col("row")[name].alias(name) for name in COUNT_COLUMNS]
    )
    limits = stored(
        fit_outlier_limits(sketch_signals(counts, signals), signals, spreads, min_docs)
    )
    row = F.col("row")

    def flag_outlier(signal: Signal) -> Column:
        limit = F.col("limits")[signal.name]
        return when(
            ~signal.value(row).between(limit["low"], limit["high"]), signal.name
        )

    outliers = array_compact(array(*map(flag_outlier, signals)))
    base_failed = (row["n_words"] < MIN_WORDS) | (
        100 * row["n_repeat_words"] > MAX_REPEAT_PERCENT * row["n_words"]
    )
    with_limits = join_lookups_salted(packed, "doc", (limits, _GROUP_KEYS))
    return unpack_columns(
        with_limits,
        base_failed=base_failed,
        outliers=outliers,
        kept=~base_failed & (size(outliers) == 0),
    )


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        sum(map(operator.eq, words, islice(words, 1, None))),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_REPEAT_WINDOW)))
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    is_repeated = np.fromiter((ngram_counts[ngram] > 1 for ngram in ngrams), np.int8)
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW, np.int8)))
