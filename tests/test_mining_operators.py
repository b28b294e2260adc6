"""Tests for set, graph and vector operators against brute-force implementations.

Size limits are set low so that small inputs exercise the code paths for skewed and oversized groups.
"""

from collections import Counter
from functools import partial
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckwright.operators.baskets import build_baskets
from deckwright.operators.components import connected_components
from deckwright.operators.itemsets import frequent_itemsets
from deckwright.operators.joins import salted_join
from deckwright.operators.near_copies import find_near_duplicates
from deckwright.operators.overlap import SetIndex
from deckwright.operators.two_means import two_means
from deckwright.operators.walk import random_walk_with_restart
from deckwright.session import materialize
from tests.support.clusters import assert_two_means
from tests.support.results import group_by_key, collect_sorted_tuples


def generate_skewed_sets(
    num_sets: int, sizes: list[int], items: int
) -> dict[int, set[int]]:
    """Generate random sets of Zipf-distributed items, with low item IDs the most frequent."""
    rng = Random(num_sets)
    weights = [1 / rank for rank in range(1, items + 1)]
    return {
        set_id: set(rng.choices(range(items), weights, k=rng.choice(sizes)))
        for set_id in range(num_sets)
    }


def sets_to_df(spark, sets: dict, repeats: bool = True):
    pairs = [(set_id, item) for set_id, items in sets.items() for item in items]
    return spark.createDataFrame(pairs + pairs[::4] * repeats, "set_id long, item long")


def find_component_roots(edges) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return {node: root for node, root in roots.items() if node != root}


def test_frequent_itemsets_with_single_block_multiple_blocks_and_duplicate_sets(spark):
    groups = {
        size: generate_skewed_sets(size, [6, 14], items=12)
        for size in (4, 10, 64, 65, 150, 300)
    }
    groups[300] |= {set_id: {0, 9, 10 + set_id % 2} for set_id in range(140)}
    groups[70] = dict.fromkeys(range(70), {1, 2, 3})
    rows = [
        (set_id, size, item)
        for size, sets in groups.items()
        for set_id, items in sets.items()
        for item in items
    ]
    support_counts = Counter(
        (size, itemset)
        for size, sets in groups.items()
        for items in sets.values()
        for length in (1, 2, 3)
        for itemset in combinations(sorted(items), length)
    )
    expected = [
        (size, list(itemset), count, size)
        for (size, itemset), count in sorted(support_counts.items())
        if size >= 5 and count / size >= 0.3
    ]
    memberships_df = spark.createDataFrame(
        rows + rows[::3], "set_id long, group int, item int"
    )
    assert (
        collect_sorted_tuples(frequent_itemsets(memberships_df, 5, 0.3, 3)) == expected
    )


def test_frequent_itemsets_across_shards_with_oversized_set(spark):
    sets = generate_skewed_sets(2048, [9, 14], items=30) | {0: set(range(1100))}
    string_sets = {set_id: sorted(map(str, items)) for set_id, items in sets.items()}
    rows = [
        (set_id, "all", item) for set_id, items in string_sets.items() for item in items
    ]
    support_counts = Counter(
        itemset
        for items in string_sets.values()
        for length in (1, 2, 3)
        for itemset in combinations([item for item in items if int(item) < 30], length)
    )
    expected = [
        ("all", list(itemset), count, 2048)
        for itemset, count in sorted(support_counts.items())
        if count / 2048 >= 0.3
    ]
    memberships_df = spark.createDataFrame(
        rows, "set_id long, group string, item string"
    )
    assert (
        collect_sorted_tuples(frequent_itemsets(memberships_df, 5, 0.3, 3)) == expected
    )


def test_find_near_duplicates_has_high_recall_and_no_false_positives(spark):
    rng = Random(0)
    base_sets = [rng.sample(range(60), size) for size in (3, 20, 24, 26, 40)]
    sets = {
        set_id: {*rng.choice(base_sets)[rng.choice([0, 0, 1, 3]) :], rng.randrange(3)}
        for set_id in range(90)
    }
    set_groups = {set_id: "hot" if set_id % 4 else "other" for set_id in list(sets)[2:]}
    expected = {
        (
            left,
            right,
            set_groups[left],
            overlap,
            overlap / len(sets[left] | sets[right]),
        )
        for left, right in combinations(set_groups, 2)
        if set_groups[left] == set_groups[right]
        and min(len(sets[left]), len(sets[right])) >= 10
        if 5 * (overlap := len(sets[left] & sets[right]))
        >= 4 * len(sets[left] | sets[right])
    }
    groups_df = spark.createDataFrame(set_groups.items(), "set_id long, group string")
    actual = collect_sorted_tuples(
        find_near_duplicates(sets_to_df(spark, sets), groups_df, 0.8, 10)
    )
    assert actual == collect_sorted_tuples(
        find_near_duplicates(sets_to_df(spark, sets), groups_df, 0.8, 10, max_items=24)
    )
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected)
    assert {pair for pair in expected if pair[-1] == 1} < set(actual) <= expected


@pytest.fixture(scope="module")
def overlapping() -> dict[int, set[int]]:
    """Return overlapping sets, a third of which are identical."""
    sets = generate_skewed_sets(40, [2, 5, 8], items=90)
    return sets | {100 + i: {0, 1, 2, 50} for i in range(20)}


@pytest.fixture(scope="module")
def index(spark, overlapping) -> SetIndex:
    return SetIndex.of(sets_to_df(spark, overlapping, repeats=False), rare_up_to=4)


SCORE_FUNCTIONS = {
    "overlap": lambda probe_size, overlap, size: overlap,
    "containment": lambda probe_size, overlap, size: overlap / size,
    "jaccard": lambda probe_size, overlap, size: overlap
    / (probe_size + size - overlap),
}


@pytest.mark.parametrize("score", SCORE_FUNCTIONS.values(), ids=SCORE_FUNCTIONS)
def test_best_candidates_include_top_k_without_generating_all_pairs(
    spark, overlapping, index, score
):
    excluded_pairs = [
        (probe_id, set_id) for probe_id in overlapping for set_id in {probe_id, 100, 7}
    ]
    excluded_df = spark.createDataFrame(excluded_pairs, "probe_id long, set_id long")
    spark_score_fn = partial(score, F.col("probe_size"))
    actual = collect_sorted_tuples(
        index.best_candidates(index.as_probes(), excluded_df, 2, spark_score_fn)
    )
    all_pairs = {
        (
            probe_id,
            set_id,
            len(items),
            len(items & probe),
            score(len(probe), len(items & probe), len(items)),
        )
        for probe_id, probe in overlapping.items()
        for set_id, items in overlapping.items()
        if items & probe and (probe_id, set_id) not in excluded_pairs
    }
    assert set(actual) <= all_pairs
    assert len(set(actual)) == len(actual) < 0.7 * len(all_pairs)
    for probe_id in overlapping:
        probe_pairs = [pair for pair in all_pairs if pair[0] == probe_id]
        assert set(
            sorted(probe_pairs, key=lambda pair: (-pair[4], pair[2], pair[1]))[:2]
        ) <= set(actual)


def test_compressed_links_preserve_degrees_and_components(overlapping, index):
    edges = [
        (left, right)
        for left, right in permutations(overlapping, 2)
        if len(overlapping[left] & overlapping[right]) >= 3
    ]
    links = collect_sorted_tuples(index.links(3))
    degrees = Counter()
    for set_id, _, count in links:
        degrees[set_id] += count
    assert degrees == Counter(left for left, _ in edges)
    assert find_component_roots([link[:2] for link in links]) == find_component_roots(
        edges
    )
    assert len(links) < len(edges) / 2


def test_join_size_scales_linearly_for_distinct_sets_sharing_frequent_items(
    spark, monkeypatch
):
    join_sizes = []

    def spy_salted_join(*args):
        pairs_df = salted_join(*args)
        join_sizes.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr("deckwright.operators.overlap.salted_join", spy_salted_join)
    for num_sets in (144, 288):
        sets = {
            n: {0, 1, 2, 1000 + n // 6, 2000 + n // 36 * 6 + n % 6}
            for n in range(num_sets)
        }
        index = SetIndex.of(sets_to_df(spark, sets, repeats=False), rare_up_to=4)
        degrees_df = index.links(3).groupBy("set_id").sum("links")
        assert {degree for _, degree in degrees_df.collect()} == {num_sets - 1}
        empty_df = spark.createDataFrame([], "probe_id long, set_id long")
        index.best_candidates(
            index.as_probes(), empty_df, 2, lambda overlap, _: overlap
        )
    assert join_sizes[2:] == [2 * size for size in join_sizes[:2]]


def test_connected_components_with_path_star_and_cycles(spark):
    path_nodes = Random(0).sample(range(60), 60)
    star_edges = [(150, node) for node in range(100, 140)]
    edges = [*pairwise(path_nodes), *star_edges, (200, 200), (300, 301), (301, 300)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_tuples(components_df) == sorted(
        find_component_roots(edges).items()
    )


@pytest.mark.parametrize("steps", [0, 1, 2, 9])
def test_random_walk_with_restart_matches_power_iteration(spark, steps):
    edges = [
        ("a", "a", 1.0),
        ("a", "x", 3.0),
        ("b", "x", 0.5),
        ("b", "y", 2.0),
        ("c", "z", 1.0),
    ]
    directed_edges = [
        (("left", left), ("right", right), weight) for left, right, weight in edges
    ]
    directed_edges += [
        (target, source, weight) for source, target, weight in directed_edges
    ]
    scores = Counter({("left", "a"): 1.0})
    for _ in range(steps):
        previous_scores, scores = scores, Counter({("left", "a"): 0.15})
        for source, target, weight in directed_edges:
            out_weight = sum(edge[2] for edge in directed_edges if edge[0] == source)
            scores[target] += 0.85 * previous_scores[source] * weight / out_weight
    expected = {
        node: score
        for (side, node), score in scores.items()
        if side == "right" and score
    }
    edges_df = spark.createDataFrame(edges, "left string, right string, weight double")
    assert dict(
        collect_sorted_tuples(random_walk_with_restart(edges_df, "a", steps, 0.15))
    ) == pytest.approx(expected)


def test_two_means_single_task_and_join_based_results_match(spark):
    rng = Random(0)
    item_pools = (range(16), range(12, 28))
    sets = {("styles", n): set(rng.sample(item_pools[n % 2], 10)) for n in range(80)}
    sets |= {("shapeless", n): set(rng.sample(range(30), 10)) for n in range(120)}
    sets |= {("equal", n): {1, 2, 3} for n in range(30)}
    sets |= {("one differs", n): {1, 2, 3 + (n == 77)} for n in range(150)}
    sets |= {
        ("oversized", n): set(range(n // 3 * 5, n // 3 * 5 + 20)) for n in range(6)
    }
    rows = [(*key, item) for key, items in sets.items() for item in items] + [
        ("too few", 1, 1)
    ]
    memberships_df = spark.createDataFrame(rows, "group string, set_id long, item int")

    actual = collect_sorted_tuples(
        two_means(materialize(build_baskets(memberships_df, "item")), 5)
    )
    split_baskets_df = materialize(build_baskets(memberships_df, "item", max_items=16))
    assert actual == collect_sorted_tuples(two_means(split_baskets_df, 5))
    assert actual == collect_sorted_tuples(
        two_means(split_baskets_df, 5, items_per_task=1)
    )
    assert_two_means(actual, sets)
    second_cluster = group_by_key(
        (group, set_id) for group, set_id, cluster, *_ in actual if cluster == 1
    )
    del second_cluster["shapeless"]
    assert second_cluster == {
        "styles": set(range(1, 80, 2)),
        "one differs": {77},
        "oversized": {3, 4, 5},
    }
