"""Deduplicate blocks of lines across the corpus by hashing a sliding window of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from billsieve.functions.nested import let
from billsieve.llm.frames import DOC_KEY, doc_key_columns, project, stored
from billsieve.llm.repeats import remove_runs, array_indices
from billsieve.operators.joins import join_lookups_salted

_INLINE_WHITESPACE = " \t\x0b\x0c\r"
_HASH_COLUMNS = ["hash", "check"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every block of ``window`` lines that already occurred in the same or an earlier document.

    Lines are split on line feeds and trimmed for comparison. Windows skip blank lines, which are removed only if they
    fall inside a removed window. Adds ``removed``, the zero-based ``(first, last)`` ranges of removed lines, and
    ``n_removed``, the number of lines in those ranges.

    Every row is returned, with empty text if all its lines are removed. Text that is null, empty or shorter than a
    window is unchanged, and empty input returns no rows. Duplicate rows count as one document and are not deduplicated
    against each other; null ids, tied ids and other columns follow the package conventions.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    texts = project(docs, "text", **doc_key_columns())
    windows = stored(texts.select(*DOC_KEY, inline(_hash_windows(col("text"), window))))
    position = struct(*DOC_KEY, "first")
    stats = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("earliest"), count("*").alias("times")
    )
    duplicates = join_lookups_salted(
        windows,
        "doc",
        (stats.filter("times > 1").drop("times"), _HASH_COLUMNS),
        how="inner",
    )
    return remove_runs(
        docs, duplicates.filter(position > col("earliest")), _split_lines, "\n"
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_windows(text: Column, window: int) -> Column:
    """Return each window's first and last line numbers and a hash, 128 bits wide to make collisions negligible."""

    def index_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            btrim(line, lit(_INLINE_WHITESPACE)).alias("content"),
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            contents = [lines[start + offset]["content"] for offset in range(window)]
            return struct(
                xxhash64(*contents).alias("hash"),
                xxhash64(lit(1), *contents).alias("check"),
                lines[start]["number"].alias("first"),
                lines[start + window - 1]["number"].alias("last"),
            )

        return transform(
            F.filter(array_indices(lines), lambda start: start + window <= size(lines)),
            hash_window,
        )

    return let(
        F.filter(
            transform(_split_lines(text), index_line),
            lambda line: line["content"] != "",
        ),
        build_windows,
    )
