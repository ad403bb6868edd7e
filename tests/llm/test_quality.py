import random
from collections import Counter

import numpy as np
import pytest

from billsieve.llm.jobs import adaptive_quality
from billsieve.llm.quality import (
    Signal,
    fit_outlier_limits,
    add_quality_flags,
    compute_quality_counts,
    sketch_signals,
)
from tests.llm.corpus import (
    EXTRA_COLUMNS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_supplied_table,
    split_words,
)
from tests.support import collect_rows


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def generate_text_with_symbols(seed):
    return generate_text(seed, 60).replace(" ", " && ", 20 + seed % 5)


def test_edge_case_metrics_match_reference(spark):
    repeated_text = " ".join([generate_text(1, 15)] * 2)
    texts = [
        None,
        "",
        " \n\x0b",
        "é😀 x <b>\n \n \na\na\na \na",
        "x " * 9,
        generate_text(2, 200_000),
    ]
    texts += [
        generate_text(3, 19),
        generate_text(3, 20),
        f"{repeated_text} {generate_text(4, 70)}",
        f"{repeated_text} {generate_text(4, 69)}",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[7], None, None)]
    actual = collect_rows(
        add_quality_flags(
            compute_quality_counts(
                documents(spark, rows, "kept", "N_words", *EXTRA_COLUMNS)
            )
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.items() >= compute_base_metrics(row["text"]).items()
        assert row["kept"] is not row["base_failed"]
    assert_extra_columns_preserved(actual)


def test_outlier_limits_are_per_group_with_fallback_for_small_groups(spark):
    baseline_rows = [(n, generate_text(n, 60), "en", "news") for n in range(300)]
    baseline_rows += [
        (n, generate_text_with_symbols(n), "c", "code") for n in range(300, 360)
    ]
    expected_outliers = {
        (1001, generate_text_with_symbols(1), "en", "news"): ["symbols"],
        (1002, generate_text_with_symbols(1), "c", "code"): [],
        (1003, generate_text_with_symbols(1), "c", "small"): [],
        (1004, generate_text_with_symbols(1), "en", "small"): ["symbols"],
        (1005, generate_text_with_symbols(1), None, None): ["symbols"],
        (
            1006,
            " ".join(word * 3 for word in generate_text(6, 60).split()),
            "en",
            "news",
        ): ["word_length"],
        (
            1007,
            " ".join(f"{word} {word}" for word in generate_text(7, 60).split()),
            "en",
            "news",
        ): ["echoed_words"],
    }
    actual = {
        row["doc_id"]: row
        for row in collect_rows(
            add_quality_flags(
                compute_quality_counts(
                    documents(spark, [*baseline_rows, *expected_outliers])
                )
            )
        )
    }
    assert all(actual[row[0]]["kept"] for row in baseline_rows)
    assert [
        (actual[row[0]]["outliers"], actual[row[0]]["kept"])
        for row in expected_outliers
    ] == [(o, not o) for o in expected_outliers.values()]


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    rng = random.Random(1)
    texts = ["x" * int(rng.lognormvariate(5, 1) + 1) for _ in range(2_000)]
    signals = [
        Signal("length", "word_chars", "n_words", min_margin=0.0, two_sided=True)
    ]
    counts_df = compute_quality_counts(documents(spark, list(enumerate(texts))))
    sketches_df = sketch_signals(counts_df.filter("doc_id < 700"), signals).union(
        sketch_signals(counts_df.filter("doc_id >= 700"), signals)
    )
    (limits,) = collect_rows(fit_outlier_limits(sketches_df, signals, spreads=0.0))
    quartiles = np.quantile(list(map(len, texts)), [0.25, 0.75], method="inverted_cdf")
    assert list(limits["limits"]["length"].values()) == pytest.approx(
        quartiles, rel=0.01
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_rows(add_quality_flags(compute_quality_counts(documents(spark, []))))
        == []
    )
    assert [
        row["kept"]
        for row in collect_rows(
            add_quality_flags(compute_quality_counts(documents(spark, [(1, None)])))
        )
    ] == [False]


def test_adaptive_quality_job_agrees_with_labels(spark, sample_dir):
    actual = {
        row["doc_id"]: row for row in collect_rows(adaptive_quality(spark, sample_dir))
    }
    for doc in read_supplied_table(sample_dir):
        assert (
            actual[doc["doc_id"]].items() >= compute_base_metrics(doc["text"]).items()
        )
    base_passed_labels = [
        label
        for label in read_supplied_table(sample_dir, "labels")
        if not actual[label["doc_id"]]["base_failed"]
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        matches = [
            actual[label["doc_id"]]["kept"] == quality
            for label in base_passed_labels
            if label["quality"] == quality
        ]
        assert np.mean(matches) >= min_recall
