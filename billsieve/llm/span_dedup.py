"""Passage-level deduplication by hashing sliding windows of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rank,
    regexp_extract_all,
    when,
    xxhash64,
)

from billsieve.llm.frames import DOC_KEY, doc_key_columns, project
from billsieve.llm.repeats import remove_runs

# A sentence ends at a newline, a CJK terminator, or terminators followed by optional closing punctuation and then
# whitespace. Trailing whitespace is retained so that concatenating the sentences reproduces the text.
_CLOSING_PUNCTUATION = r"""["'”’»)\]]*+"""
_FULLWIDTH_TERMINATORS = r"\u3002\uFF01\uFF1F"
_SENTENCE = rf"(?!\z)\s*+(?:[^.!?{_FULLWIDTH_TERMINATORS}\n]++|[.!?]++(?!{_CLOSING_PUNCTUATION}\s))*+[.!?{_FULLWIDTH_TERMINATORS}]*+{_CLOSING_PUNCTUATION}\s*+"

_HASH_COLUMNS = ["hash", "check"]
_SPAN_SCHEMA = "hash bigint, check bigint, doc bigint, text_hash bigint, first int, last int, repeats boolean"
_DOCS_PER_BATCH = 2_000


@dataclass(frozen=True)
class SpanThreshold:
    """The minimum length at which a repeated span of sentences counts as a duplicate.

    A span needs at least ``sentences`` sentences and, because short sentences repeat by chance, ``min_words`` words.
    A span with fewer sentences also qualifies if it has at least ``enough_words`` words.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24

    def reach(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the length, in sentences, of the shortest qualifying span starting at each sentence.

        If no span qualifies, the length exceeds the number of remaining sentences.
        """
        word_offsets = np.concatenate([[0], np.cumsum(word_counts)])

        def count_sentences_needed(num_words: int) -> np.ndarray:
            return np.searchsorted(
                word_offsets, word_offsets[:-1] + max(num_words, 1)
            ) - np.arange(len(word_counts))

        return np.minimum(
            np.maximum(count_sentences_needed(self.min_words), self.sentences),
            count_sentences_needed(self.enough_words),
        )


def split_sentences(text: Column) -> Column:
    """Split text into sentences, retaining each sentence's trailing whitespace."""
    return regexp_extract_all(text, lit(_SENTENCE), 0)


def remove_repeated_spans(
    docs: DataFrame, length: SpanThreshold = SpanThreshold()
) -> DataFrame:
    """Remove sentences in spans that meet ``length`` and already occurred in the same or an earlier document.

    Sentences are compared with whitespace normalized. The shortest qualifying spans starting and ending at each
    sentence are hashed; together they fully cover every repeated run. Adds ``removed`` (the zero-based
    ``(first, last)`` sentence indices of each removed run) and ``n_removed`` (the number of sentences removed).

    Duplicate spans are first detected within each batch of documents, and only the batch's earliest occurrence is
    compared across the corpus. This avoids task skew even if a third of all documents share a passage.

    Every row is returned, with empty text if all its sentences are removed. Text that is null, empty or shorter than a
    span is unchanged, and empty input yields no rows. Duplicate rows count as one document and aren't deduplicated
    against each other; null ids, tied ids and other columns follow the package conventions.
    """
    sentences = split_sentences(coalesce("text", lit(""))).cast("array<binary>")
    # Sort so that a retried task forms the same batches and shuffles each span to the same partition.
    texts = project(docs, "text", **doc_key_columns()).sortWithinPartitions(*DOC_KEY)
    spans = project(texts, *DOC_KEY, sentences=sentences).mapInArrow(
        partial(_hash_spans, length), _SPAN_SCHEMA
    )
    # Known duplicates need no further comparison, so partition them by document key instead of span hash.
    spans = spans.withColumn(
        "hash", when(col("repeats"), xxhash64(*DOC_KEY)).otherwise(col("hash"))
    )
    occurrence = rank().over(
        Window.partitionBy(*_HASH_COLUMNS).orderBy(*DOC_KEY, "first")
    )
    duplicate_spans = spans.withColumn("occurrence", occurrence).filter(
        "repeats OR occurrence > 1"
    )
    return remove_runs(docs, duplicate_spans, split_sentences, "")


def _hash_spans(
    length: SpanThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCS_PER_BATCH):
            yield pa.record_batch(
                _mark_duplicates(
                    _extract_spans(batch.slice(start, _DOCS_PER_BATCH), length)
                )
            )


def _extract_spans(
    docs: pa.RecordBatch, length: SpanThreshold
) -> dict[str, np.ndarray]:
    """Extract the spans from a batch of documents, using 128-bit hashes to avoid collisions across the corpus."""
    sentence_counts = docs["sentences"].value_lengths().to_numpy()
    sentence_to_doc = np.repeat(np.arange(len(docs)), sentence_counts)
    digests, word_counts = bytearray(), []
    for sentence in docs["sentences"].flatten().to_numpy(zero_copy_only=False):
        words = sentence.split()
        digests += xxhash.xxh3_64_digest(b" ".join(words))
        word_counts.append(len(words))

    indices = np.arange(len(sentence_to_doc))
    word_counts = np.array(word_counts, np.int64)
    forward_len = length.reach(word_counts)
    backward_len = length.reach(word_counts[::-1])[::-1]
    ends = indices[backward_len <= indices + 1]
    ends = ends[forward_len[ends - backward_len[ends] + 1] != backward_len[ends]]
    first = np.concatenate([indices, ends - backward_len[ends] + 1])
    last = np.concatenate([indices + forward_len - 1, ends])
    doc_end = np.cumsum(sentence_counts)
    in_one_document = last < doc_end[sentence_to_doc[first]]
    first = first[in_one_document]
    last = last[in_one_document]

    digest_slices = map(slice, (8 * first).tolist(), (8 * last + 8).tolist())
    hashes = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(digests[s]) for s in digest_slices), np.int64
    )
    doc_indices = sentence_to_doc[first]
    doc_start = (doc_end - sentence_counts)[doc_indices]
    return {
        "hash": hashes[0::2],
        "check": hashes[1::2],
        **{name: docs[name].to_numpy()[doc_indices] for name in DOC_KEY},
        "first": (first - doc_start).astype(np.int32),
        "last": (last - doc_start).astype(np.int32),
    }


def _mark_duplicates(spans: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Deduplicate identical span rows and flag all but the earliest span per hash as ``repeats``."""
    order = np.lexsort(list(spans.values())[::-1])
    spans = {name: values[order] for name, values in spans.items()}

    def equals_previous_row(columns: list[str]) -> np.ndarray:
        is_equal = np.zeros(len(order), bool)
        is_equal[1:] = np.logical_and.reduce(
            [spans[name][1:] == spans[name][:-1] for name in columns]
        )
        return is_equal

    is_distinct = ~equals_previous_row(list(spans))
    return {
        name: values[is_distinct]
        for name, values in (
            spans | {"repeats": equals_previous_row(_HASH_COLUMNS)}
        ).items()
    }
