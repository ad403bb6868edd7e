import random

import pytest
from pyspark.sql.functions import col

from billsieve.llm.jobs import line_window_dedup, sentence_span_dedup
from billsieve.llm.line_dedup import remove_repeated_lines
from billsieve.llm.span_dedup import remove_repeated_spans, split_sentences
from tests.llm.corpus import (
    EXTRA_COLUMNS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_supplied_table,
    split_words,
)
from tests.support import collect_rows


def without_repeated_lines(texts):
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            content = tuple(lines[index].strip() for index in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        results.append(
            (
                "\n".join(
                    line
                    for index, line in enumerate(lines)
                    if index not in removed_indices
                ),
                removed_indices,
            )
        )
    return results


def without_repeated_spans(sentence_lists):
    """Deduplicate sentence spans by brute force, checking every span that is long enough, not only the shortest."""
    seen, results = set(), []
    for sentences in sentence_lists:
        tokenized, removed_indices = [
            tuple(split_words(sentence)) for sentence in sentences
        ], set()
        for start in range(len(tokenized)):
            for end in range(start + 1, min(start + 30, len(tokenized)) + 1):
                span = tuple(tokenized[start:end])
                word_count = sum(map(len, tokenized[start:end]))
                if word_count >= 24 or (word_count >= 16 and len(span) >= 3):
                    if span in seen:
                        removed_indices.update(range(start, end))
                    seen.add(span)
        results.append(
            (
                "".join(
                    sentence
                    for index, sentence in enumerate(sentences)
                    if index not in removed_indices
                ),
                removed_indices,
            )
        )
    return results


def collect_results(result_df):
    results = []
    for row in sorted(collect_rows(result_df), key=lambda row: row["doc_id"]):
        spans = row["removed"]
        assert all(
            previous["last"] + 1 < current["first"]
            for previous, current in zip(spans, spans[1:])
        )
        removed_indices = {
            index for span in spans for index in range(span["first"], span["last"] + 1)
        }
        assert row["n_removed"] == len(removed_indices)
        results.append((row["text"], removed_indices))
    return results


def collect_sentences(docs):
    return [
        row[0]
        for row in docs.orderBy("doc_id").select(split_sentences(col("text"))).collect()
    ]


def test_line_dedup_matches_sequential_reference(spark):
    lines = ["a", "b", " a\t", "c\r", "", "  ", "d", "é"]
    texts = [
        "\n".join(random.Random(seed).choices(lines, k=seed % 14))
        for seed in range(120)
    ]
    docs = documents(spark, list(enumerate(texts))[::-1])
    assert collect_results(remove_repeated_lines(docs)) == without_repeated_lines(texts)


def test_span_dedup_matches_sequential_reference(spark):
    pool = [
        generate_text(size, size, sentence_words=size)
        for size in (1, 2, 5, 7, 9, 13, 30)
    ]
    pool = [
        sentence + separator for sentence in pool for separator in (" ", "\n", "  ")
    ]
    texts = [
        "".join(random.Random(seed).choices(pool, k=seed % 17)) for seed in range(150)
    ]
    docs = documents(spark, list(enumerate(texts))[::-1])
    assert collect_results(remove_repeated_spans(docs)) == without_repeated_spans(
        collect_sentences(docs)
    )


def test_sentence_splitting_is_lossless(spark):
    expected = [
        [" One 3.5 e.g.x. ", '"Two?!" ', "Heading\n\n", "三。", "last"],
        [],
        ["  "],
        ["... ", ".\n"],
    ]
    assert (
        collect_sentences(documents(spark, list(enumerate(map("".join, expected)))))
        == expected
    )


def test_detects_duplicate_passage_starting_mid_sentence(spark):
    passage = generate_text(1, 56)
    prefix = generate_text(2, 20).rstrip(".")
    rows = [
        (1, passage),
        (2, f"{prefix} {passage} The end."),
        (3, "Yes. No. Yes."),
        (4, "Yes. No. Yes."),
    ]
    texts = [
        text
        for text, _ in collect_results(remove_repeated_spans(documents(spark, rows)))
    ]
    assert texts == [
        passage,
        f"{prefix} {passage.split('.')[0]}. The end.",
        rows[2][1],
        rows[3][1],
    ]


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_spans])
def test_dedup_handles_edge_case_rows(spark, remove):
    block, other_block = (
        generate_text(seed, 32).replace(". ", ".\n") for seed in (1, 2)
    )
    long_text = generate_text(3, 160_000).replace(". ", ".\n")
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, " \n\n \n"),
        (4, " \n\n \n"),
        (5, block),
        (5, block),
        (7, long_text),
    ]
    rows = [
        *unchanged_rows,
        (None, block, None, None),
        (8, long_text),
        (9, f"a\n{other_block}"),
        (9, f"b\n{other_block}"),
    ]
    actual = collect_rows(remove(documents(spark, rows, "removed", *EXTRA_COLUMNS)))
    same_id_word_counts = sorted(
        len(split_words(row["text"])) for row in actual if row["doc_id"] == 9
    )
    other_rows = [(row["doc_id"], row["text"]) for row in actual if row["doc_id"] != 9]
    assert sorted(other_rows, key=str) == sorted(
        [*unchanged_rows, (None, ""), (8, "")], key=str
    )
    assert same_id_word_counts == [1, 33]
    assert_extra_columns_preserved(actual)
    assert collect_rows(remove(documents(spark, []))) == []
    assert [
        row["text"] for row in collect_rows(remove(documents(spark, [(1, None)])))
    ] == [None]


def test_dedup_jobs_match_reference_on_sample_corpus(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_supplied_table(sample_dir), key=lambda doc: doc["doc_id"]
        )
    ]
    assert collect_results(
        line_window_dedup(spark, sample_dir)
    ) == without_repeated_lines(texts)
    sentences = collect_sentences(documents(spark, list(enumerate(texts))))
    assert collect_results(
        sentence_span_dedup(spark, sample_dir)
    ) == without_repeated_spans(sentences)
