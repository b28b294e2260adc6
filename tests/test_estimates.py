"""Tests that approximate query results stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from deckwright.operators.sketches import estimate_distinct, find_heavy_hitters
from deckwright.queries import estimates
from deckwright.queries.sql import build_expected_sql
from tests.support import rows
from tests.support.results import (
    group_by_key,
    run_sql,
    run_sql_as_tuples,
    collect_sorted_tuples,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(
    actual: list[tuple], counts: Counter, min_share: float
) -> None:
    total = counts.total()
    frequent_values = {
        value for value, count in counts.items() if count >= min_share * total
    }
    assert frequent_values <= {value for value, _, _ in actual}
    for value, estimate, reported_total in actual:
        assert reported_total == total
        assert abs(estimate - counts[value]) <= min_share / 2 * total <= counts[value]


def test_card_reach(spark, data_dir):
    statement = """
        SELECT card_name, count(DISTINCT owner_id), count(DISTINCT decks.commander_name)
        FROM deck_cards JOIN decks USING (deck_id) WHERE card_name IS NOT NULL GROUP BY ALL
    """
    exact = sorted(run_sql_as_tuples(data_dir, statement))
    actual = collect_sorted_tuples(estimates.approx_card_reach(spark, data_dir))
    for (name, *counts), (exact_name, *exact_counts) in zip(actual, exact, strict=True):
        assert name == exact_name and counts == pytest.approx(exact_counts, rel=0.05)


def test_synergy_quantiles(spark, data_dir):
    entries = run_sql(
        data_dir, build_expected_sql("commander_card_inclusion")
    ).to_pylist()
    scores = [
        (entry["recommendation_type"], entry["synergy_score"]) for entry in entries
    ]
    scores = [
        (group, score)
        for rec_type, score in scores
        if score is not None
        for group in (rec_type, "all")
    ]
    actual = collect_sorted_tuples(estimates.approx_synergy_quantiles(spark, data_dir))
    percentiles = {1, 5, 25, 50, 75, 95, 99}
    assert group_by_key(row[:2] for row in actual) == dict.fromkeys(
        group_by_key(scores), percentiles
    )
    for group, percentile, count, value in actual:
        values = sorted(score for score_group, score in scores if score_group == group)
        assert count == len(values)
        assert bisect_left(values, value) / count <= (percentile + 1) / 100
        assert bisect_right(values, value) / count >= (percentile - 1) / 100


def test_most_played_cards(spark, data_dir):
    statement = "SELECT card_name, count(*) FROM deck_cards WHERE card_name IS NOT NULL GROUP BY 1"
    actual = collect_sorted_tuples(estimates.approx_most_played_cards(spark, data_dir))
    assert_heavy_hitters(
        actual, Counter(dict(run_sql_as_tuples(data_dir, statement))), 0.002
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    """The frequent values come last, when the sketches are already full."""
    row_id = F.col("id")
    value = F.when(row_id >= 180_000, F.floor(F.log2(row_id - 179_999))).otherwise(
        -row_id - 1
    )
    df = spark.range(200_000).select(value.alias("value"))
    counts = Counter(df.toArrow()["value"].to_pylist())
    assert_heavy_hitters(
        collect_sorted_tuples(find_heavy_hitters(df, "value", 0.01)), counts, 0.01
    )
    (distinct_estimate,) = df.select(estimate_distinct(F.col("value"))).first()
    assert distinct_estimate == pytest.approx(len(counts), rel=0.05)


def test_sampling_selects_whole_decks_regardless_of_row_order(spark, tmp_path):
    lines = [
        line
        for n in range(300)
        for line in rows.make_deck_lines(n, "Aria", [f"{n}a", f"{n}b"])
    ]
    samples = []
    for seed in (1, 2):
        Random(seed).shuffle(lines)
        folder = rows.write_source_tables(
            tmp_path / str(seed), deck_cards=lines + lines[:99]
        )
        samples.append(
            collect_sorted_tuples(
                estimates.sampled_inclusion_rates(spark, folder), "card_name"
            )
        )
    cards_per_deck = Counter(int(name[:-1]) for (name,) in samples[0])
    assert samples[0] == samples[1]
    assert list(cards_per_deck.values()) == [2] * 100
    assert 35 <= sum(deck_id < 150 for deck_id in cards_per_deck) <= 65
