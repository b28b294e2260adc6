"""Tests for ML queries: edge-case robustness, improvement over a baseline and no holdout leakage."""

import logging
import math
from collections import Counter
from random import Random
from statistics import correlation

import pytest
from deckwright.queries.catalog import get_all_queries
from tests.support import rows
from tests.support.results import group_by_key


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, medium_dir) -> bool:
    """Return whether the dataset has a learnable signal; the edge-case tables are random."""
    return data_dir == medium_dir


@pytest.fixture
def report(caplog):
    caplog.set_level(logging.INFO, "deckwright")
    return caplog


def evaluate_suggestions(
    predictions: list[tuple], train: dict, holdout: dict, k: int
) -> tuple[float, float]:
    """Validate the suggestions and return their hit rate and that of a popularity baseline."""
    item_counts = Counter(item for items in train.values() for item in items)
    by_popularity = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    suggestions = group_by_key((user, tuple(rest)) for user, *rest in predictions)
    assert suggestions.keys() <= holdout.keys() and len(set(predictions)) == len(
        predictions
    )
    baseline_hits = 0
    for user, holdout_item in holdout.items():
        candidates = [item for item in by_popularity if item not in train[user]]
        baseline_hits += holdout_item in candidates[:k]
        ranks, items, scores, hits = (
            zip(*sorted(suggestions[user])) if candidates else [()] * 4
        )
        assert ranks == tuple(range(1, min(k, len(candidates)) + 1))
        assert len(set(items) & set(candidates)) == len(items)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert hits == tuple(item == holdout_item for item in items)
    return sum(row[-1] for row in predictions) / len(holdout), baseline_hits / len(
        holdout
    )


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name.startswith("learned_")]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert get_all_queries()[name](spark, empty_dir).collect() == []
