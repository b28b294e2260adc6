"""Tests for mart query plans and for mart output against hand-computed results."""

import re

import pyarrow.parquet as pq
import pytest

from deckwright.errors import ConfigurationError
from deckwright.plans import marts
from deckwright.queries import models, questions
from deckwright.queries.inputs import read_recommendations
from deckwright.sources.database import Database
from tests.support.results import get_physical_plan, collect_sorted_tuples
from tests.support.rows import (
    make_card,
    make_commander,
    make_list_row,
    write_source_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    cards = [
        make_card("o1", "Aria", mana_cost="{2}{W}", edhrec_rank=5),
        make_card("o2", "Bolt", mana_cost="{R}"),
        make_card("o3", "Bolt", mana_cost="{R}{R}"),
        make_card("o4", "Dusk", mana_cost="{B}", oracle_text="Keep an Artifact."),
        make_card("o5", "Eon", mana_cost="{U/R}", edhrec_rank=5),
    ]
    commanders = [
        make_commander("p1", "o1", "Aria"),
        make_commander("p2", "o4", "Dusk"),
        make_commander("p3", "o5", "Eon"),
        make_commander("p4", "o9", "Ghost"),
    ]
    entries = [
        ("p1", "new_card", "Bolt", 57, 800, 0.3),
        ("p1", "high_synergy", "Bolt", 57, 800, 0.3),
        ("p1", "top_cards", "Bolt", 57, 800, 0.3),
        ("p1", "land", "Forest", 10, 0, None),
        ("p1", "utility_land", "Forest", 10, None, -0.1),
        ("p1", "creature", "Aria", None, 100, None),
        ("p2", "instant", "Bolt", 1, 3, 0.05),
        ("p2", "sorcery", None, 1, 4, 0.01),
        ("p8", "land", "Orphan", 1, 2, 0.5),
        ("p4", "high_synergy", "Bolt", 2, 3, 0.2),
    ]
    columns = ("name", "num_decks", "potential_decks", "synergy")
    list_rows = [
        make_list_row(parent, kind, 0, **dict(zip(columns, values)))
        for parent, kind, *values in entries
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("marts"),
        oracle_cards=cards + cards[:2],
        commanders=commanders,
        commander_lists=list_rows,
    )


def read_rows_in_file_order(df, *columns: str) -> list[tuple]:
    """Read the given columns from a table's Parquet files, preserving on-disk row order."""
    paths = sorted(uri.removeprefix("file://") for uri in df.inputFiles())
    stored_rows = (row for path in paths for row in pq.read_table(path).to_pylist())
    return [tuple(row[column] for column in columns) for row in stored_rows]


def test_card_mart_keeps_top_entry_and_is_sorted_by_synergy(spark, data_dir):
    mart_df = models.build_card_recommendations(spark, data_dir)
    columns = (
        "card_name",
        "mana_cost",
        "inclusion_rate",
        "synergy_score",
        "recommendation_type",
    )
    assert read_rows_in_file_order(mart_df, "commander_oracle_id", *columns) == [
        ("o1", "Bolt", "{R}", 0.0712, 0.3, "high_synergy"),
        ("o1", "Forest", None, None, -0.1, "utility_land"),
        ("o1", "Aria", "{2}{W}", None, None, "creature"),
        ("o4", "Bolt", "{R}", 0.3333, 0.05, "instant"),
        ("o4", None, None, 0.25, 0.01, "sorcery"),
        ("o9", "Bolt", "{R}", 0.6667, 0.2, "high_synergy"),
    ]


def test_commander_mart_averages_all_entries_and_is_sorted_by_rank(spark, data_dir):
    mart_df = models.build_commander_recommendations(spark, data_dir)
    metric_columns = (
        "num_recommended_cards",
        "num_high_synergy_cards",
        "avg_synergy_score",
    )
    assert read_rows_in_file_order(
        mart_df, "commander_name", "mana_cost", "edhrec_rank", *metric_columns
    ) == [
        ("Aria", "{2}{W}", 5, 3, 1, 0.2),
        ("Eon", "{U/R}", 5, 0, 0, None),
        ("Dusk", "{B}", None, 1, 0, 0.03),
        ("Ghost", None, None, 1, 1, 0.2),
    ]


def test_new_cards_include_cards_with_another_type_in_mart(spark, data_dir):
    new_cards_df = questions.new_cards_per_commander(spark, data_dir)
    assert collect_sorted_tuples(new_cards_df, "commander_oracle_id", "card_name") == [
        ("o1", "Bolt")
    ]


def test_queries_filter_by_parameters(spark, data_dir):
    recommendations_df = questions.cards_for_commander(
        spark, data_dir, commander="Aria"
    )
    assert collect_sorted_tuples(
        recommendations_df, "place", "card_name", "verdict"
    ) == [
        (1, "Bolt", "add"),
        (2, "Forest", "avoid"),
        (3, "Aria", None),
    ]
    assert questions.cards_for_commander(spark, data_dir, commander="aria").count() == 0
    by_color_df = questions.commanders_by_color(spark, data_dir, preferred="RUB")
    assert collect_sorted_tuples(by_color_df, "place", "oracle_id", "colors") == [
        (1, "o5", "UR"),
        (2, "o4", "B"),
    ]
    by_mechanic_df = questions.commanders_by_mechanic(
        spark, data_dir, phrase="AN ARTIFACT"
    )
    assert collect_sorted_tuples(by_mechanic_df, "commander_name", "found_in") == [
        ("Dusk", "oracle_text")
    ]
    with pytest.raises(ConfigurationError):
        questions.commanders_by_color(spark, data_dir, preferred="blue")


def test_marts_scan_lists_once_and_reduce_before_shuffle(spark, data_dir):
    database = Database(spark, data_dir)
    commanders_df, cards_df = database.read_all("commanders", "oracle_cards")
    entries_df = read_recommendations(database)
    card_plan = get_physical_plan(marts.build_card_mart(entries_df, cards_df))
    commander_plan = get_physical_plan(
        marts.build_commander_mart(entries_df, commanders_df, cards_df)
    )

    def find_list_scans(plan: str) -> list[str]:
        return re.findall(
            r"FileScan parquet \[(parent_id[^\]]*)\]", re.sub(r"#\d+L?", "", plan)
        )

    assert (
        len(find_list_scans(card_plan)) == 1 and "row_number(), 1, Partial" in card_plan
    )
    assert find_list_scans(commander_plan) == ["parent_id,field,header,name,synergy"]
    assert "Expand" not in commander_plan


@pytest.mark.parametrize("rows_per_task", [0, 2])
def test_card_mart_reduces_hot_keys_before_shuffle(
    spark, data_dir, monkeypatch, rows_per_task
):
    database = Database(spark, data_dir)
    entries_df = read_recommendations(database)
    cards_df = database.read("oracle_cards")
    expected = marts.build_card_mart(entries_df, cards_df).collect()
    monkeypatch.setattr(marts, "ROWS_PER_TASK", rows_per_task)
    mart_df = marts.build_card_mart(entries_df, cards_df)
    assert re.search(
        r"WindowGroupLimit \[commander_oracle_id.*Partial", get_physical_plan(mart_df)
    )
    assert mart_df.collect() == expected
