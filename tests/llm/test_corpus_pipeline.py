from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EXTRA_COLUMNS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import read_rows, collect_rows

CONFLICTING_COLUMNS = (
    *EXTRA_COLUMNS,
    "kept",
    "n_words",
    "removed",
    "size",
    "copies",
    "copy",
    "fingerprint",
)
REPEATED_BLOCK = generate_text(100, 32).replace(". ", ".\n")
LONG_TEXT = generate_text(101, 30_000)
ROWS = [
    *[(n, generate_text(n, 60), "en", "large") for n in range(60)],
    (60, None),
    (61, ""),
    (62, generate_text(62, 60).replace(" ", " | "), "en", "large"),
    (63, REPEATED_BLOCK, "en", "large"),
    (64, REPEATED_BLOCK, "en", "large"),
    (65, f"{generate_text(65, 40)}\n{REPEATED_BLOCK}", "en", "small"),
    (66, LONG_TEXT, "en", "large"),
    (66, LONG_TEXT, "en", "large"),
    (67, f"{LONG_TEXT} more", "en", "large"),
    (None, generate_text(68, 40), None, None),
]


def run(spark, rows, folder):
    docs_df = documents(spark, rows, *CONFLICTING_COLUMNS).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    tokenized = collect_rows(corpus_pipeline.run(spark, str(folder), f"{folder}/out"))
    return (
        docs_df.columns,
        [read_rows(f"{folder}/out", name) for name, _ in corpus_pipeline.STAGES[:-1]],
        tokenized,
    )


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return run(spark, ROWS, tmp_path_factory.mktemp("pipeline"))


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_consumes_previous_stage_output(outputs):
    _, (filtered, trimmed, deduplicated, mixed), tokenized = outputs
    assert Counter(row[0] for row in ROWS) - ids(filtered) == {60: 1, 61: 1, 62: 1}
    assert ids(filtered) - ids(trimmed) == {64: 1}
    assert [row["text"] for row in trimmed if row["doc_id"] == 65] == [
        generate_text(65, 40)
    ]
    assert ids(trimmed) - ids(deduplicated) == {66: 1, 67: 1}
    assert (ids(mixed)[65], ids(mixed)[None]) == (3, 3) and set(ids(mixed)) <= set(
        ids(deduplicated)
    )
    assert ids(tokenized) == ids(mixed) and all(
        row["round_trip"] and row["token_ids"] for row in tokenized
    )


def test_stages_preserve_input_columns(outputs):
    input_columns, stage_outputs, tokenized = outputs
    for rows in stage_outputs:
        assert list(rows[0]) == input_columns
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        assert_extra_columns_preserved(rows, CONFLICTING_COLUMNS)
    assert_extra_columns_preserved(tokenized, CONFLICTING_COLUMNS)


def test_downstream_stages_handle_unfiltered_input(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (2, ""), (None, "word", None, None)]
    )
    id_counts = [
        ids(collect_rows(stage(spark, docs_df, "")))
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert id_counts == [
        {1: 1, 2: 2, None: 1},
        {1: 1, None: 1},
        {None: 1},
        {1: 1, 2: 2, None: 1},
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, [], tmp_path)[1:] == ([[]] * 4, [])
