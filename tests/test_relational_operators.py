"""Tests for join, ranking, basket and reshape operators against plain Python on skewed data."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from deckwright.operators.baskets import (
    top_k_missing,
    build_baskets,
    extract_item,
    explode_baskets,
)
from deckwright.operators.joins import (
    flag_matches,
    repartition_by_keys,
    materialize_lookup,
    salted_join,
    skew_join,
)
from deckwright.operators.ranking import number_rows, add_running_total, top_k
from deckwright.operators.reshape import flatten
from deckwright.session import materialize
from tests.support.results import group_by_key, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled and a 4 KB skewed partition threshold."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "24",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, x int"
    )
    right_df = spark.createDataFrame(
        [("a", 5), ("a", 6), ("c", 7), (None, 8)], "key string, y int"
    )
    assert collect_sorted_tuples(
        skew_join(left_df, right_df, "key", how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_pushes_key_filter_down_to_both_sides(spark, tmp_path, how):
    spark.range(9).write.parquet(str(tmp_path / "ids"))
    left_df, right_df = (spark.read.parquet(str(tmp_path / "ids")) for _ in range(2))
    assert (
        get_physical_plan(
            skew_join(left_df, right_df, "id", how).filter("id = 5")
        ).count("To(id,5)")
        == 2
    )


@pytest.fixture
def hot_rows(without_broadcasts):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = without_broadcasts.range(0, 60_000, numPartitions=6).select(key, F.hash("id"))
    return df.toDF("key", "x")


def test_repartition_by_keys_splits_hot_key_despite_downstream_aggregation(hot_rows):
    partitioned_df = repartition_by_keys(hot_rows, "key").withColumn(
        "task", F.spark_partition_id()
    )
    grouped_df = partitioned_df.groupBy("key").agg(
        F.min("task") < F.max("task"), F.max("x")
    )
    assert [
        key for key, is_split, _ in grouped_df.collect() if is_split and key == 0
    ] == [0]


def test_skew_join_splits_hot_key_between_aggregations(hot_rows):
    counts_df = hot_rows.groupBy("key").count()

    def uses_skew_optimization(joined_df) -> bool:
        result_df = joined_df.groupBy("key").agg(
            F.sum(F.col("x") * F.col("count")).alias("sum")
        )
        result_df = result_df.select(F.max("sum"))
        result_df.collect()
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_optimization(skew_join(hot_rows, counts_df, "key"))
    assert not uses_skew_optimization(hot_rows.join(counts_df, "key"))


def test_materialize_lookup_broadcasts_only_within_size_limit(spark):
    df = spark.range(100)
    lookup_df = df.withColumn("text", F.repeat(F.lit("x"), 1000))
    for max_bytes, strategy in (
        (200_000, "BroadcastHashJoin"),
        (50_000, "SortMergeJoin"),
    ):
        joined_df = skew_join(df, materialize_lookup(lookup_df, max_bytes), "id")
        assert strategy in get_physical_plan(joined_df)
        assert joined_df.count() == 100


def test_salted_join_matches_plain_join(spark):
    left_df = spark.createDataFrame(
        [(n % 3 and n % 5, n) for n in range(40)], "key int, x int"
    )
    right_df = spark.createDataFrame(
        [(n % 2 and n % 7, n) for n in range(30)] * 2, "key int, y int"
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_salt=4)
    assert collect_sorted_tuples(joined_df, "key", "x", "y") == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("sizes", [(600, 1), (1, 600), (100, 100)])
def test_salted_join_distributes_hot_key_across_partitions(without_broadcasts, sizes):
    left_df, right_df = (
        without_broadcasts.range(size).select(
            (F.col("id") % 1).alias("key"), F.col("id").alias(column)
        )
        for size, column in zip(sizes, "xy")
    )
    partition_sizes_df = (
        salted_join(left_df, right_df, ["key"], 8)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        max(count for _, count in partition_sizes_df.collect())
        < sizes[0] * sizes[1] / 4
    )


def test_flag_matches_does_not_duplicate_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    flagged_df = flag_matches(df, lookup_df, "key", "is_known")
    assert collect_sorted_tuples(flagged_df) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_number_rows_handles_hot_and_null_keys(spark, rows_per_task):
    keys = Random(0).choices(["hot", "hot", "hot", None, "a", "b"], k=301)
    pairs = [(key, n * 37 % 301) for n, key in enumerate(keys)]
    df = spark.createDataFrame(pairs, "key string, value int")
    expected = {
        (key, value, rank)
        for key, values in group_by_key(pairs).items()
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    }
    numbered_df = number_rows(
        df, ["key"], [F.desc("value")], rows_per_task=rows_per_task
    )
    assert Counter(collect_sorted_tuples(numbered_df)) == Counter(expected)


def test_global_running_total_avoids_single_partition(without_broadcasts):
    df = without_broadcasts.range(5000)
    totals_df = add_running_total(df, [], ["id"], F.col("id") % 7 - 3, "total")
    assert collect_sorted_tuples(totals_df) == list(
        enumerate(accumulate(n % 7 - 3 for n in range(5000)))
    )
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_top_k_limits_groups_before_shuffle(spark):
    df = spark.range(3000).withColumn("key", F.col("id") % 2)
    top_per_key_df = top_k(df, ["key"], [F.desc("id")], 1)
    assert collect_sorted_tuples(top_per_key_df) == [(2998, 0, 1), (2999, 1, 1)]
    assert "row_number(), 1, Partial" in get_physical_plan(top_per_key_df)
    assert top_k(df, ["key"], ["id"], 1200).count() == 2400
    global_top_df = top_k(df, [], [F.desc("id")], 2)
    assert collect_sorted_tuples(global_top_df, "id", "place") == [(2998, 2), (2999, 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(global_top_df)


@pytest.fixture(scope="module")
def memberships() -> list[tuple]:
    """Return rows for set sizes around the 8-item limit, an empty set and an all-duplicates set."""
    rng = Random(0)
    pairs = [
        (size, item) for size in range(1, 15) for item in rng.sample(range(20), size)
    ]
    return [*pairs, *pairs[::3], (0, None), (12, None), *[(-1, 3)] * 50]


@pytest.fixture(scope="module")
def sets(memberships) -> dict[int, list[int]]:
    return {
        set_id: sorted(items - {None})
        for set_id, items in group_by_key(memberships).items()
    }


@pytest.fixture(scope="module")
def baskets(spark, memberships):
    df = spark.createDataFrame(memberships, "set_id long, item int")
    return materialize(build_baskets(df, "item", max_items=8))


def test_build_baskets_collects_only_sets_within_size_limit(baskets, sets):
    expected = [
        (set_id, len(items), chunk)
        for set_id, items in sorted(sets.items())
        for chunk in ([items] if len(items) <= 8 else [[item] for item in items])
    ]
    assert collect_sorted_tuples(baskets) == expected


def test_extract_item_removes_one_item_from_sets_of_any_size(baskets, sets):
    remaining_df = extract_item(
        baskets.filter("size > 1"), F.pmod(F.lit(23), "size"), "taken"
    )
    expected = [
        (set_id, len(items) - 1, items[23 % len(items)], item)
        for set_id, items in sorted(sets.items())
        for item in items
        if item != items[23 % len(items)]
    ]
    assert (
        collect_sorted_tuples(
            explode_baskets(remaining_df, "item"), "set_id", "size", "taken", "item"
        )
        == expected
    )


@pytest.mark.parametrize("shelves", [1, 3])
def test_top_k_missing_with_global_or_per_group_candidates(
    spark, baskets, sets, shelves
):
    """The three-group case covers a long, a short and a missing candidate list."""
    entries = [(0, item, item * 7 % 5) for item in range(20)] + [
        (1, item, 1) for item in range(4)
    ]
    candidates_df = spark.createDataFrame(entries, "shelf long, item int, score int")
    if shelves > 1:
        baskets = baskets.withColumn("shelf", F.pmod("set_id", F.lit(shelves)))
    else:
        candidates_df = candidates_df.filter("shelf = 0").drop("shelf")
    result_df = top_k_missing(
        baskets, candidates_df, "item", [F.desc("score"), "item"], 3
    )

    expected = []
    for set_id, items in sorted(sets.items()):
        missing_items = [
            (item, score)
            for group, item, score in sorted(entries, key=lambda entry: -entry[2])
            if group == set_id % shelves and item not in items
        ]
        expected += [
            (set_id, rank, *entry) for rank, entry in enumerate(missing_items[:3], 1)
        ]
    assert (
        collect_sorted_tuples(result_df, "set_id", "place", "item", "score") == expected
    )


def test_flatten_names_columns_by_nested_field_path(spark):
    schema = "id int, outer struct<`a.b`: int, inner: struct<c: string>>"
    flattened_df = flatten(
        spark.createDataFrame([(1, (2, ("x",))), (2, None)], schema), "__"
    )
    assert flattened_df.columns == ["id", "outer__a.b", "outer__inner__c"]
    assert collect_sorted_tuples(flattened_df) == [(1, 2, "x"), (2, None, None)]
