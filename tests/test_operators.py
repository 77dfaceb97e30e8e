"""Tests that operators match plain Spark and Python results and balance partitions under skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from ordersynth.operators import ids, raking, sizing
from ordersynth.operators.components import connected_components, extend_components
from ordersynth.operators.copies import number_copies, repeat_rows
from ordersynth.operators.ids import (
    number_by_quantile,
    number_rows,
    number_within_groups,
    sort_evenly,
    with_surrogate_id,
)
from ordersynth.operators.joins import Dimension, lookup
from ordersynth.operators.medians import group_medians
from ordersynth.operators.sizing import fits_broadcast, repartition_if_small
from ordersynth.sources.scratch import materialize, get_checkpoint_dir
from tests.support import assert_same_rows, to_multiset, physical_plan, session_settings


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 80% of rows share one key, and some keys are null or unmatched."""
    key = when(col("id") % 5 > 0, 7).when(col("id") % 100 > 0, col("id") % 300)
    return spark.range(0, 4000, 1, 8).withColumn("key", key)


@pytest.fixture
def labels(spark):
    rows = [(key, f"label {key}") for key in [None, *range(0, 200), 15, 15]]
    return spark.createDataFrame(rows, "key int, label string")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_matches_native_join(facts, labels, either_size, how, null_safe):
    join_condition = (
        facts.key.eqNullSafe(labels.key) if null_safe else facts.key == labels.key
    )
    expected_df = facts.join(labels, join_condition, how)
    expected_df = (
        expected_df.drop(labels.key) if how in ("left", "inner") else expected_df
    )
    assert to_multiset(
        lookup(facts, labels, ["key"], how, null_safe=null_safe)
    ) == to_multiset(expected_df)


def test_lookup_spreads_hot_key_across_partitions(facts, labels, as_if_large):
    assert get_max_partition_fraction(facts.join(labels, "key", "left")) > 0.8
    assert get_max_partition_fraction(lookup(facts, labels, ["key"])) < 0.5


def test_match_all_spreads_hot_dimension_key_across_partitions(
    facts, labels, as_if_large
):
    matched_df = Dimension(facts, ["key"]).match_all(labels)
    assert to_multiset(matched_df) == to_multiset(labels.join(facts, "key", "left"))
    assert get_max_partition_fraction(matched_df) < 0.5


def test_broadcast_depends_on_the_measured_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10_000)
    wide_df = spark.range(1000).withColumn(
        "text", repeat(col("id").cast("string"), 500)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert fits_broadcast(wide_df.filter("id < 10"))
        assert not fits_broadcast(wide_df.filter("id < 30"))


def test_broadcast_check_rejects_oversized_materialized_table_without_a_scan(
    spark, monkeypatch
):
    stored_df = materialize(
        spark.range(5000).withColumn("noise", xxhash64("id")), "noise"
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    unreadable_df = stored_df.filter("id IS NOT NULL").withColumn(
        "noise", raise_error(lit("read"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not Dimension(unreadable_df, ["id"]).is_small


def test_only_medium_sized_tables_are_repartitioned(spark):
    dfs = (
        repartition_if_small(spark.range(0, num_rows, 1, 1))
        for num_rows in (10, 10**6, 10**10)
    )
    assert ["Exchange" in physical_plan(df) for df in dfs] == [False, True, False]


def test_large_dimension_is_filtered_to_keys_of_small_batch(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    squares_dim = Dimension(
        spark.range(5000).withColumn("square", col("id") ** 2), ["id"]
    )
    batch_df = spark.range(-1, 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        filtered_dim = squares_dim.narrowed_to(batch_df)
        assert filtered_dim.is_small and not squares_dim.is_small
        assert dict(filtered_dim.lookup(batch_df).collect()) == {
            -1: None,
            0: 0,
            1: 1,
            2: 4,
        }


def test_row_numbers_are_consecutive_in_sort_order(facts, as_if_large):
    numbered = number_rows(facts, "n", [col("key").asc_nulls_last(), "id"])
    sorted_rows = sorted(
        facts.collect(), key=lambda row: (row.key is None, row.key, row.id)
    )
    assert to_multiset(numbered.rows) == Counter(
        (*row, n) for n, row in enumerate(sorted_rows)
    )
    assert numbered.count == 4000
    assert "SinglePartition" not in physical_plan(numbered.rows)


def test_cumulative_weights_span_range_partitions_and_reset_per_group(
    facts, as_if_large
):
    weighted_df = facts.withColumn("weight", col("id") % 9 + 1)
    groups = defaultdict(list)
    for row in sorted(weighted_df.collect()):
        groups[row.key].append(row)
    expected = [
        (row.id, running_total - row.weight, len(rows))
        for rows in groups.values()
        for row, running_total in zip(
            rows, accumulate(row.weight for row in rows), strict=True
        )
    ]
    numbered_df = number_within_groups(
        weighted_df, "before", ["key"], ["id"], "weight"
    ).rows
    assert_same_rows(
        numbered_df.select("id", "before", "group_rows").collect(), expected
    )


def test_surrogate_ids_are_unique_and_deterministic_for_duplicate_rows(
    facts, as_if_large
):
    first, second = (
        to_multiset(
            with_surrogate_id(facts.repartition(num_partitions).select("key"), "id")
        )
        for num_partitions in (1, 7)
    )
    assert first == second
    assert sorted(row_id for _, row_id in first.elements()) == list(range(4000))
    assert Counter((key,) for key, _ in first) == to_multiset(facts.select("key"))


def test_sort_spreads_hot_key_across_partitions(facts, as_if_large):
    sorted_df = sort_evenly(facts.select("key").dropna(), ["key"])
    rows = sorted_df.withColumn("task", spark_partition_id()).collect()
    assert rows == sorted(rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_sort_partitions_scale_beyond_session_default_for_large_inputs(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "SORT_TASK_BYTES", 100_000)
    monkeypatch.setattr(sizing, "MOST_TASK_BYTES", 10_000)
    monkeypatch.setattr(ids, "MAX_RANGE_ROWS", 15_000)
    df = spark.range(150_000)
    by_quantile_df = number_by_quantile(df, "n", ["id"], col("id") / 150_000).rows
    numbered_df = number_rows(df, "n", ["id"]).rows
    assert (
        get_max_partition_fraction(by_quantile_df) < 0.15
        and get_max_partition_fraction(sort_evenly(df, ["id"])) < 0.15
    )
    assert len(numbered_df.inputFiles()) == 12
    assert by_quantile_df.union(numbered_df).filter("n <> id").isEmpty()


def test_row_numbers_do_not_overflow_with_billions_of_rows_per_partition(
    spark, monkeypatch
):
    original_id_fn = monotonically_increasing_id
    monkeypatch.setattr(
        F, "monotonically_increasing_id", lambda: original_id_fn() + (2**33 - 2)
    )
    numbered_df = number_by_quantile(spark.range(4), "n", ["id"], lit(0.5)).rows
    assert [row.n - 2**33 for row in numbered_df.collect()] == [-2, -1, 0, 1]


def test_number_by_quantile_uses_a_single_shuffle(spark):
    df = spark.range(60_000, 0, -1, 5)
    quantile = (col("id") / 60_001) ** 2
    numbered_df = number_by_quantile(df, "n", ["id"], quantile).rows
    assert physical_plan(numbered_df).count("Exchange") == 1
    assert numbered_df.collect() == [(n + 1, n) for n in range(60_000)]
    assert get_max_partition_fraction(numbered_df) < 0.3
    assert numbered_df.filter("id = 777").orderBy(desc("id")).first() == (777, 776)
    with pytest.raises(ValueError, match="place"):
        number_by_quantile(df, "n", ["id"], quantile * 2)


def test_rows_are_repeated_any_number_of_times(spark, either_size):
    df = spark.createDataFrame(
        [(None,), (-1,), (0,), (1,), (3,), (4,), (50,)], "times int"
    )
    expected = Counter(
        (times, copy + 1) for times in (1, 3, 4, 50) for copy in range(times)
    )
    assert to_multiset(repeat_rows(df, col("times"), "copy")) == expected


def test_number_copies_spreads_large_duplicate_group_across_partitions(
    facts, as_if_large
):
    numbered_df = number_copies(facts.select("key"), "copy")
    counts = to_multiset(facts.select("key"))
    assert to_multiset(numbered_df) == Counter(
        (*key, n + 1) for key in counts for n in range(counts[key])
    )
    assert get_max_partition_fraction(numbered_df) < 0.5


def test_medians_are_exact(spark, either_size):
    rng = random.Random(5)
    sizes = {None: 40, "one": 1, "two": 2, "odd": 301, "even": 300, "edge": 7}
    groups = {
        key: [rng.choice([1.0, -2.5, rng.random(), rng.random()]) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("no values", None)], "key string, value double")
    assert_same_rows(
        group_medians(df, ["key"], "value", "median").collect(),
        [
            (key, statistics.median(values), len(values))
            for key, values in groups.items()
        ],
    )


def test_connected_components_handles_long_chains_and_large_hubs(spark, either_size):
    chain = range(120)
    star = range(200, 300)
    cycle = [400, 401, 402]
    edges = [
        *pairwise(chain),
        *((299, node) for node in star),
        *pairwise(cycle * 2),
        (500, 500),
    ]
    nodes_by_root = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).rglob("_SUCCESS"))
    for node, root in connected_components(edges_df).collect():
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == [
        list(chain),
        list(star),
        cycle,
    ]
    assert (
        len(set(Path(get_checkpoint_dir(spark)).rglob("_SUCCESS")) - checkpoints_before)
        <= 2
    )


def test_new_edges_merge_existing_components_and_add_new_ones(spark):
    roots_df = spark.sql(
        "VALUES (1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5) AS t(node, root)"
    )
    edges_df = spark.sql("VALUES (2, 4), (4, 7), (6, 5), (8, 9), (9, NULL) AS t(a, b)")
    nodes_by_root = defaultdict(list)
    for node, root in extend_components(roots_df, edges_df).collect():
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == [
        [1, 2, 3, 4, 7],
        [5, 6],
        [8, 9],
    ]


@pytest.mark.parametrize("collected", [0, 100], ids=["by joins", "by factors"])
def test_raking_matches_row_by_row_reference(spark, monkeypatch, collected):
    monkeypatch.setattr(raking, "MAX_COLLECTED_COMBINATIONS", collected)
    rng = random.Random(8)

    def generate_rows(count, values):
        return [(row_id, *rng.choices(values, k=3)) for row_id in range(count)]

    batch = generate_rows(60, [None, "", "a", "b"])
    reference = generate_rows(200, [None, "a", "a", "b", "unseen"])
    weights = [1.0] * len(batch)
    for margin in (1, 2, 3) * 2:
        reference_counts = Counter(row[margin] for row in reference)
        targets = {row[margin]: 1 + reference_counts[row[margin]] for row in batch}
        totals = Counter()
        for row in batch:
            totals[row[margin]] += weights[row[0]]
        for row in batch:
            target = targets[row[margin]] * len(batch) / sum(targets.values())
            weights[row[0]] *= target / totals[row[margin]]

    schema = "id int, x string, y string, z string"
    dfs = (spark.createDataFrame(rows, schema) for rows in (batch, reference))
    raked_df = raking.rake(*dfs, ["x", "y", "z"], sweeps=2)
    assert_same_rows(
        raked_df.select("id", "weight").collect(), list(enumerate(weights))
    )
