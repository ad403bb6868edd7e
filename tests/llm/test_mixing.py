from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from billsieve.llm.jobs import source_mix
from billsieve.llm.mixing import plan_mix, explode_copies, assign_round_robin_weights
from tests.llm.corpus import (
    EXTRA_COLUMNS,
    assert_extra_columns_preserved,
    documents,
    read_supplied_table,
    split_words,
)
from tests.support import group_rows, collect_rows


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_near_targets(plan_rows):
    rows_by_source = group_rows(plan_rows, "source")
    targets = compute_expected_targets(
        {
            source: sum(row["size"] for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, rows in rows_by_source.items():
        assert [row["target"] for row in rows] == pytest.approx(
            [float(targets[source])] * len(rows)
        )
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        max_doc_size = max(
            sum(row["size"] for row in doc_rows)
            for doc_rows in group_rows(rows, "doc_id").values()
        )
        assert abs(sampled_size - targets[source]) <= max_doc_size / 2
        copy_counts = {row["copies"] for row in rows if row["size"]} or {0}
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)


def build_mix_plan(docs_df, **options):
    return plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)), **options)


def test_meets_capped_targets_regardless_of_partitioning(spark):
    counts = {"Z": 900, "a": 4, "b": 60, "c": 500, "￿": 130, "😀": 300, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = documents(
        spark,
        [(n, "w " * (1 + n % 37), "en", source) for n, source in enumerate(sources)],
    )
    actual = collect_rows(build_mix_plan(docs_df))
    assert_near_targets(actual)
    assert {row["copies"] for row in actual if row["source"] in ("a", "b")} == {3}
    assert sorted(
        collect_rows(build_mix_plan(docs_df.repartition(7))), key=str
    ) == sorted(actual, key=str)


def test_inclusion_rate_is_proportional_to_preference(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'w' AS text", "'web' AS source", "1 + id % 4 AS score"
    )
    rows_by_score = group_rows(
        collect_rows(build_mix_plan(docs_df, preference=col("score"), share=1.5)),
        "score",
    )
    assert (
        sum(row["copies"] for rows in rows_by_score.values() for row in rows) == 30_000
    )
    inclusion_rates = [
        np.mean([row["copies"] - 1 for row in rows_by_score[score]])
        for score in (1, 2, 3, 4)
    ]
    assert inclusion_rates == pytest.approx([0.2, 0.4, 0.6, 0.8], abs=0.025)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "silent"),
        (2, " ", "en", "silent"),
        (3, ""),
        (4, "a b"),
        (4, "a b"),
        (5, "w " * 300_000),
    ]
    plan_df = build_mix_plan(
        documents(
            spark,
            [*rows, (None, "a b c", None, None)],
            "size",
            "Target",
            "copy",
            *EXTRA_COLUMNS,
        )
    )
    actual = collect_rows(plan_df)
    assert sorted(row["size"] for row in actual) == [0, 0, 0, 2, 2, 2, 300_000]
    assert_near_targets(actual)
    assert_extra_columns_preserved(actual)
    expected = sorted(
        ((row["doc_id"], copy) for row in actual for copy in range(row["copies"])),
        key=str,
    )
    assert (
        sorted(
            (
                (row["doc_id"], row["copy"])
                for row in collect_rows(explode_copies(plan_df))
            ),
            key=str,
        )
        == expected
    )


def test_source_without_weight_gets_zero_copies(spark):
    docs_df = documents(spark, [(1, "a b", "en", "wanted"), (2, "c d", "en", "other")])
    plan_df = plan_mix(
        docs_df, spark.createDataFrame([("wanted", 1)], "source string, weight int")
    )
    assert {row["doc_id"]: row["copies"] for row in collect_rows(plan_df)} == {
        1: 2,
        2: 0,
    }


def test_handles_empty_input(spark):
    assert collect_rows(build_mix_plan(documents(spark, []))) == []


def test_source_mix_job_meets_targets(spark, sample_dir):
    actual = collect_rows(source_mix(spark, sample_dir))
    expected_sizes = sorted(
        (doc["doc_id"], len(split_words(doc["text"])))
        for doc in read_supplied_table(sample_dir)
    )
    assert sorted((row["doc_id"], row["size"]) for row in actual) == expected_sizes
    assert all(row["taken"] == row["copies"] * row["size"] for row in actual)
    assert_near_targets(actual)
