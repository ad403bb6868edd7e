"""PII detection using validated regex matches and context-based bootstrapping.

Email addresses, IP addresses, card numbers and phone numbers in a standard format serve as seeds. The words around
them form context patterns, such as ``call me _``. Patterns and the identifiers they surround form a bipartite graph
that is scored iteratively: a pattern's confidence comes from the fraction of its identifiers known to be of one kind,
and a high-confidence pattern propagates its score to the rest. This finds, e.g., phone numbers without a country code.

Only built-in Spark functions are used. Identifiers are stored as hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from billsieve.functions.nested import let
from billsieve.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    pack_columns,
    project,
    stored,
    materialize_with_count,
    unpack_columns,
)
from billsieve.operators.joins import join_lookup, join_lookups_salted

PII_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching time linear and stack depth constant, even on very long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PII_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidate identifiers: six or more grouped digits, or a token of six or more characters with a digit or an at sign.
_PII_HINT = r"[0-9@]|\[at\]"
_GROUPED_DIGITS = r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){5,39}+(?![\w@])"
_IDENTIFIER_PATTERN = rf"(?=[\w.%+-]*?(?:{_PII_HINT}))\w[\w.%+@\[\]-]{{4,}}[A-Za-z0-9]"
_CANDIDATE_PATTERN = rf"(?<![\w.%+@-])(?:{_GROUPED_DIGITS}|{_IDENTIFIER_PATTERN})"

_CONTEXT_CHARS = 48
# Pseudocount of unlabeled identifiers added to every pattern, so a few chance matches can't yield high confidence.
_CONFIDENCE_SMOOTHING = 2
# Use decimals so that sums don't depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, learned: boolean>>"
)


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Add a ``pii`` column of ``(start, end, kind, learned)`` spans, sorted by start and then in ``PII_KINDS`` order.

    Offsets are zero-based code point positions with an exclusive end. Standard-format spans are the leftmost
    non-overlapping matches of each kind that pass validation; ``learned`` spans never overlap them. ``seeds``
    supplies additional known ``(kind, value)`` pairs of any kind. Every occurrence of a known identifier is tagged,
    ignoring case. Confidence is based on distinct identifiers, so duplicate texts add no evidence.

    Null or empty text yields an empty array, and empty input yields no rows. Confidence ties go to the kind that sorts
    last alphabetically. Null ids, duplicate rows and other columns follow the package conventions.
    """
    mentions = stored(_extract_mentions(docs))
    candidates = mentions.filter(col("kind").isNull())
    labels = project(
        candidates.filter(col("overlaps").isNotNull()), "instance", kind=col("overlaps")
    )
    if seeds is not None:
        labels = labels.unionByName(
            project(
                seeds.dropna(subset=["kind", "value"]),
                "kind",
                instance=_instance_hash("value"),
            )
        )
    labels = _bootstrap(
        _build_pattern_graph(candidates, min_confidence),
        labels,
        iterations,
        min_confidence,
    )

    unmatched = candidates.filter(col("overlaps").isNull()).select(
        *DOC_KEY, "start", "end", "instance"
    )
    learned = join_lookups_salted(
        unmatched, "doc", (labels.select("instance", "kind"), ["instance"]), how="inner"
    )
    span_columns = [*DOC_KEY, "start", "end", "kind"]
    spans = project(
        mentions.filter(col("kind").isNotNull()), *span_columns, learned=lit(False)
    )
    spans = spans.union(project(learned, *span_columns, learned=lit(True)))
    with_spans = join_lookup(
        pack_columns(docs, **doc_key_columns()), _collect_spans(spans), DOC_KEY
    )
    return unpack_columns(with_spans, pii=coalesce("pii", array().cast(_SPANS_TYPE)))


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return (
            when(index_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    values = transform(split(reverse(digits), "").cast("array<int>"), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return _passes_luhn(digits)
    return length(digits).between(9, 15) if kind == "phone" else lit(True)


def _instance_hash(value: Column | str) -> Column:
    return xxhash64(lower(value))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: the previous word, the previous two, the next two, and one on each side."""

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        word_at = {
            offset: try_element_at(left if offset < 0 else right, lit(offset))
            for offset in (-2, -1, 1, 2)
        }
        space = lit(" ")
        return array(
            concat(word_at[-1], lit(" _")),
            concat(word_at[-2], space, word_at[-1], lit(" _")),
            concat(lit("_ "), word_at[1], space, word_at[2]),
            concat(word_at[-1], lit(" _ "), word_at[1]),
        )

    max_chars = lit(_CONTEXT_CHARS)
    return array_compact(
        build_patterns(
            tokenize(F.right(before, max_chars)), tokenize(F.left(after, max_chars))
        )
    )


def _transform_matches(
    text: Column, pattern: str, func: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Apply ``func(match, index, text since the previous match, text up to the next match)`` to each regex match."""

    def map_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return let(
            gaps,
            lambda parts: transform(
                matches, lambda match, i: func(match, i, parts[i], parts[i + 1])
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), map_matches)


def _find_matches(kind: str | None) -> Column:
    """Find the regex matches for ``kind`` in ``text``, or the candidate identifiers if ``kind`` is None."""

    def build_match_struct(
        value: Column, index: Column, before: Column, after: Column
    ) -> Column:
        return struct(
            lit(kind).cast("string").alias("kind"),
            index.alias("number"),
            length(before).alias("gap"),
            length(value).alias("length"),
            (_is_valid(kind, value) if kind else lit(True)).alias("valid"),
            _instance_hash(value).alias("instance"),
            (
                array().cast("array<string>")
                if kind
                else _context_patterns(before, after)
            ).alias("patterns"),
        )

    return _transform_matches(
        col("text"),
        _PII_PATTERNS[kind] if kind else _CANDIDATE_PATTERN,
        build_match_struct,
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid matches and candidates with their offsets. ``overlaps`` is the kind of an overlapping match."""
    texts = project(
        docs.filter(col("text").rlike(_PII_HINT)), "text", **doc_key_columns()
    )
    matches = texts.select(
        *DOC_KEY, inline(concat(*[_find_matches(kind) for kind in (*PII_KINDS, None)]))
    )
    matches = matches.distinct().repartition(*DOC_KEY)

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*DOC_KEY, "kind").orderBy("number")
    )
    mentions = (
        matches.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .filter("valid")
    )

    # This ordering places each candidate after exactly those matches that start before it ends.
    is_match = col("kind").isNotNull()
    window = Window.partitionBy(*DOC_KEY).orderBy(
        when(is_match, col("start")).otherwise(col("end")), is_match
    )
    furthest_match = F.max(when(is_match, struct("end", "kind"))).over(window)
    overlaps = when(furthest_match["end"] > col("start"), furthest_match["kind"])
    return project(
        mentions,
        *DOC_KEY,
        "kind",
        "start",
        "end",
        "instance",
        "patterns",
        overlaps=overlaps,
    )


def _build_pattern_graph(candidates: DataFrame, min_confidence: float) -> DataFrame:
    """Build ``(pattern, instance, reach)`` edges for patterns with enough instances to attain ``min_confidence``."""
    edges = stored(
        candidates.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    support = edges.groupBy("pattern").agg(F.count("*").alias("reach"))
    eligible = support.filter(
        F.round(col("reach") / (col("reach") + _CONFIDENCE_SMOOTHING), 6)
        >= min_confidence
    )
    return stored(
        join_lookups_salted(edges, "instance", (eligible, ["pattern"]), how="inner")
    )


def _most_confident(labels: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        labels.groupBy("instance")
        .agg(best)
        .select("instance", "best.kind", "best.confidence")
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Propagate ``(instance, kind, confidence)`` labels until none are added, for at most ``iterations`` passes."""
    labels, count = materialize_with_count(
        _most_confident(seeds.withColumn("confidence", lit(1).cast(_CONFIDENCE_TYPE)))
    )
    for _ in range(iterations):
        labeled_edges = join_lookups_salted(
            edges, "pattern", (labels, ["instance"]), how="inner"
        )
        confidence = (
            F.sum("confidence") / (col("reach") + _CONFIDENCE_SMOOTHING)
        ).cast(_CONFIDENCE_TYPE)
        scores = (
            labeled_edges.groupBy("pattern", "reach", "kind")
            .agg(confidence.alias("confidence"))
            .drop("reach")
        )
        accepted = scores.filter(col("confidence") >= min_confidence)
        propagated = join_lookups_salted(
            edges, "instance", (accepted, ["pattern"]), how="inner"
        ).select(labels.columns)
        previous_count = count
        labels, count = materialize_with_count(
            _most_confident(labels.union(propagated))
        )
        if count == previous_count:
            break
    return labels


def _collect_spans(spans: DataFrame) -> DataFrame:
    kind_order = array_position(lit(list(PII_KINDS)), col("kind")).alias("kind_order")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_order, "end", "kind", "learned"))
    )
    fields = ("start", "end", "kind", "learned")
    pii = transform(
        sorted_spans, lambda span: struct(*[span[name].alias(name) for name in fields])
    )
    return spans.groupBy(*DOC_KEY).agg(pii.alias("pii"))
