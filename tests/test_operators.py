"""Tests for distributed operators against brute-force results, using many partitions and a skewed key."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, md5, spark_partition_id

from billsieve.operators import substrings
from billsieve.operators.components import find_connected_components
from billsieve.operators.draws import RandomOrder
from billsieve.operators.joins import join_lookup, join_lookups_salted, prefilter
from billsieve.operators.ordering import number_rows, running_totals
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.operators.substrings import join_on_substring
from tests import by_hand
from tests.support import get_final_plan, group_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_skewed_df(spark, num_rows):
    """Create a DataFrame where about a third of the rows have key 0 and about a tenth have a null key."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    names_df = spark.range(0, 5_000, 1, 5).select(
        md5(col("id").cast("string")).alias("name")
    )
    numbered_df = number_rows(names_df, [desc("name")], "number", start=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted((row.name for row in names_df.collect()), reverse=True), 2**40)
    )


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(3_000).repartition(5)
    running_df, totals = running_totals(
        df, ["id"], {"place": lit(1), "total": col("id") % 7 - 2}
    )
    expected_sums = list(accumulate(i % 7 - 2 for i in range(3_000)))
    assert sorted(running_df.collect()) == [
        (i, i + 1, total) for i, total in enumerate(expected_sums)
    ]
    assert totals == {"place": 3_000, "total": expected_sums[-1]}
    assert "SinglePartition" not in get_final_plan(running_df)


@pytest.mark.parametrize("sort_limit", [0, 100_000])
def test_random_sample_has_exact_requested_size(spark, sort_limit):
    keys_df = spark.range(50_000)
    order = RandomOrder(keys_df, "id", "test", 42, sort_limit)
    ordered_ids = [row.id for row in keys_df.orderBy(*order.sort_key()).collect()]
    assert order.size == 50_000
    for count in (0, 1, 12_345, 49_999, 60_000):
        assert {
            row.id for row in keys_df.filter(order.among_first(count)).collect()
        } == set(ordered_ids[:count])


def test_random_samples_are_uniform_and_independent(spark):
    keys_df = spark.range(40_000)
    in_sample_a, in_sample_b = (
        RandomOrder(keys_df, "id", purpose, 42).among_first(20_000)
        for purpose in ("one", "other")
    )
    group_counts = (
        keys_df.groupBy(
            in_sample_a.alias("one"), in_sample_b.alias("other"), col("id") < 20_000
        )
        .count()
        .collect()
    )
    assert len(group_counts) == 8 and all(
        abs(row["count"] - 5_000) < 300 for row in group_counts
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_preserves_join_results(spark, how):
    skewed_df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "nullif(id, 2) AS key", "-id AS value"
    )
    value_by_key = dict(lookup_df.collect())
    expected = {
        "left": [(*row, value_by_key.get(row.key)) for row in skewed_df.collect()],
        "inner": [
            (*row, value_by_key[row.key])
            for row in skewed_df.collect()
            if row.key in value_by_key
        ],
        "left_anti": [
            tuple(row) for row in skewed_df.collect() if row.key not in value_by_key
        ],
    }
    assert (
        sorted(
            join_lookups_salted(
                skewed_df, "id", (lookup_df, ["key"]), how=how
            ).collect()
        )
        == expected[how]
    )


def test_salting_distributes_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 80_000)
    joined_df = join_lookups_salted(
        skewed_df, "id", (skewed_df.groupBy("key").count(), ["key"])
    )
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(joined_df.withColumn("task", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 80_000 / 5


def test_join_lookup_supports_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = make_skewed_df(spark, 60_000)
    assert "skew=true" in get_final_plan(
        join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(1)
    names = {"".join(rng.choices("ab.%📦", k=rng.randrange(12))) for _ in range(400)}
    fragments = {
        "".join(rng.choices("ab.%📦", k=rng.choice([0, 1, 2, 4, 7, 300])))
        for _ in range(200)
    }
    long_names = [
        "".join(rng.choices(["a" * 9, "ab" * 5, "📦."], k=rng.randrange(3, 12)))
        for _ in range(200)
    ]
    names |= set(long_names)
    fragments |= {
        name[rng.randrange(4) :][: rng.choice([15, 16, 17, 30, 99])]
        for name in long_names
    }
    result_df = join_on_substring(
        spark.createDataFrame(
            [(fragment,) for fragment in fragments], "fragment string"
        ),
        spark.createDataFrame([(name,) for name in names], "name string"),
        col("name"),
        F.count("*"),
        F.max("name"),
    )
    expected_matches = {
        fragment: [name for name in names if fragment in name] for fragment in fragments
    }
    assert sorted(result_df.collect()) == sorted(
        (fragment, len(matches) or None, max(matches, default=None))
        for fragment, matches in expected_matches.items()
    )
    assert "NestedLoop" not in get_final_plan(
        result_df
    ) and "Cartesian" not in get_final_plan(result_df)


def test_substring_join_scales_linearly_with_name_length(spark, monkeypatch):
    def count_substrings_per_name(length):
        names_df = spark.range(20).selectExpr(
            f"left(concat(sha2(string(id), 512), sha2(hex(-id), 512)), {length}) name"
        )
        fragments_df = spark.range(1, length + 1).selectExpr(
            "repeat('a', int(id)) AS fragment"
        )
        counts = []
        monkeypatch.setattr(
            substrings, "_among", lambda df, *_: counts.append(df.count()) or df
        )
        join_on_substring(fragments_df, names_df, col("name"), F.count("*"))
        return sum(counts) / 20

    assert all(
        length
        < count_substrings_per_name(length)
        <= (substrings.NGRAM_LENGTH + 1) * length
        for length in (40, 200)
    )


@pytest.mark.parametrize("finish_limit", [60, 200_000])
def test_connected_components_handle_long_chains_and_hot_keys(spark, finish_limit):
    rng = random.Random(2)
    keys_by_node = {node: {f"chain {node}", f"chain {node + 1}"} for node in range(80)}
    keys_by_node |= {node: {"hot", f"own {node}"} for node in range(100, 300)}
    keys_by_node |= {
        node: {f"loose {rng.randrange(500)}" for _ in range(2)}
        for node in range(300, 500)
    }
    node_keys_df = spark.createDataFrame(
        [(node, key) for node in keys_by_node for key in keys_by_node[node]] * 2,
        "node bigint, key string",
    )

    components = group_rows(
        collect_rows(find_connected_components(node_keys_df, finish_limit)), "component"
    )
    actual = {
        component: sorted(row["node"] for row in rows)
        for component, rows in components.items()
    }
    expected = by_hand.connected_groups(
        keys_by_node, lambda left, right: keys_by_node[left] & keys_by_node[right]
    )
    assert sorted(actual.values()) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_prefilter_broadcasts_keys_only_within_size_limit(spark):
    skewed_df = make_skewed_df(spark, 3_000).selectExpr("id", "string(key) AS key")
    keys_df = skewed_df.filter("id IN (1, 3, 7)").select("key")
    filtered_df = prefilter(keys_df)(skewed_df)
    assert sorted(filtered_df.collect()) == [
        row for row in skewed_df.collect() if row.key in ("1", "0", None)
    ]
    assert "Exchange hashpartitioning" not in get_final_plan(filtered_df)
    assert prefilter(keys_df, limit_bytes=100)(skewed_df) is skewed_df


def test_connected_components_converge_on_very_long_chain(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id AS node", "explode(array(id, id + 1)) AS key"
    )
    assert [
        row["count"]
        for row in find_connected_components(chain_df, 0)
        .groupBy("component")
        .count()
        .collect()
    ] == [100_000]


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(
    spark, tmp_path, settings
):
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(0, 100_000, 1, 1).write.parquet(str(tmp_path / "one_row_group"))
    (parquet_path,) = (tmp_path / "one_row_group").glob("*.parquet")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(
                parquet_path.stat().st_size // num_cores
            )
        }
    )
    repartitioned_df = ensure_parallelism(spark.read.parquet(str(parquet_path)))
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count()
        >= num_cores / 2
    )
    well_partitioned_df = spark.range(0, 1_000, 1, num_cores)
    assert ensure_parallelism(well_partitioned_df) is well_partitioned_df
