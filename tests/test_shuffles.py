"""Tests for the data that deck queries shuffle when their tables are too large to broadcast."""

import re

import pytest

from deckwright.operators.joins import materialize_lookup
from deckwright.queries.catalog import get_all_queries
from tests.support.rows import (
    make_commander,
    make_deck,
    make_deck_lines,
    make_list_row,
    write_source_tables,
)


@pytest.fixture
def plans(spark, tmp_path, monkeypatch, capsys):
    """Return a function that captures the plans of a named query's result, checkpoints and writes."""
    deck_headers = [
        make_deck(i, "Leader", theme=("tokens", None)[i % 2]) for i in range(24)
    ]
    deck_lines = [
        row
        for i in range(24)
        for row in make_deck_lines(i, "Leader", map(str, range(i, 44)))
    ]
    data_dir = write_source_tables(
        tmp_path,
        decks=deck_headers,
        deck_cards=deck_lines,
        commanders=[make_commander("row", "id", "Leader")],
        commander_lists=[
            make_list_row("row", "high_synergy", 0, name="30", synergy=0.5)
        ],
    )
    session = spark.newSession()
    dataframe_cls = type(spark.range(0))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def print_plan(df):
        df.explain("formatted")
        return df

    def capture_plans(query_name: str) -> str:
        get_all_queries()[query_name](session, data_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(print_plan(df)))
    )
    return capture_plans


@pytest.fixture
def large_lookups(monkeypatch):
    monkeypatch.setattr(materialize_lookup, "__defaults__", (0,))


def get_shuffle_columns(plan_text: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert exchange_inputs
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_card_shuffles(plan_text: str) -> int:
    """Count shuffles that contain deck cards as rows, arrays or partial aggregation buffers."""
    array_cols = {"items", "other_items"}
    deck_cols = {"deck_id", "set_id"}
    card_cols = {"card_name", "buf"}
    shuffles = [cols for cols in get_shuffle_columns(plan_text) if "score" not in cols]
    return sum(
        bool(cols & array_cols or (cols & deck_cols and cols & card_cols))
        for cols in shuffles
    )


def test_micro_batch_joins_commanders_without_extra_card_shuffle(plans):
    # One shuffle by deck to build arrays, one by commander to count, and one by shard to write.
    assert count_card_shuffles(plans("stream_deck_inclusion")) == 3


def test_sampled_inclusion_rates_shuffle_cards_once(plans):
    assert count_card_shuffles(plans("sampled_inclusion_rates")) == 1


def test_card_reach_joins_headers_without_shuffling_deck_card_rows(
    plans, large_lookups
):
    plan_text = plans("approx_card_reach")
    assert not any(
        {"deck_id", "card_name"} <= cols for cols in get_shuffle_columns(plan_text)
    )
    assert set(re.findall(r"collect_set\(card_name#\d+(L?)", plan_text)) == {"L"}


@pytest.mark.parametrize(
    "name",
    [
        "sampled_inclusion_rates",
    ],
)
def test_deck_counts_use_integer_encoded_card_names(plans, name):
    assert set(re.findall(r"collect_set\(card_name#\d+(L?)", plans(name))) == {"L"}


def test_card_mart_shuffles_entries_once_by_card_and_once_to_sort(plans):
    assert (
        sum(
            "card_slug" in cols
            for cols in get_shuffle_columns(plans("run_transform_models"))
        )
        == 2
    )
