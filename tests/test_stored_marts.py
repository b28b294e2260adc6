"""Test stored mart queries and the refresh preview against hand-computed results."""

import pytest

from deckwright.queries import models, stored_marts
from deckwright.sources.warehouse import Warehouse
from tests.support import rows
from tests.support.results import get_physical_plan, collect_sorted_tuples
from tests.support.small_world import build_small_dataset
from tests.support.stops import record_commits


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    card_attributes = {
        "Aria": ("{W/U}", "Creature — Elf", None),
        "Bran": ("{2}{U}", "Creature — Elf Scribe", 7),
        "Cora": ("{U}{R}", "Creature — Elf", 1),
        "Dorn": ("{3}", "Creature — Elf", 2),
        "Edda": ("{W}", "Creature — elf", 7),
    }
    entries = [
        ("Twin", 0.5),
        ("Echo", 0.5),
        (None, 0.9),
        ("Dud", -0.1),
        ("Blank", None),
    ]
    base_dir = tmp_path_factory.mktemp("marts")
    data_dir = rows.write_source_tables(
        base_dir / "tables",
        oracle_cards=[
            rows.make_card(
                name, name, mana_cost=cost, type_line=type_line, edhrec_rank=rank
            )
            for name, (cost, type_line, rank) in card_attributes.items()
        ],
        commanders=[rows.make_commander(name, name, name) for name in card_attributes],
        commander_lists=[
            rows.make_list_row("Aria", "land", 0, name="Dud", synergy=0.0),
            *(
                rows.make_list_row("Bran", "land", position, name=name, synergy=synergy)
                for position, (name, synergy) in enumerate(entries)
            ),
        ],
    )
    models.run_transform_models(spark, data_dir, warehouse=str(base_dir / "warehouse"))
    return str(base_dir / "warehouse")


def test_search_filters_by_color_and_type_without_source_tables(
    spark, tmp_path, warehouse
):
    def search(preferred_colors: str, type_phrase: str, *columns: str) -> list[tuple]:
        options = {
            "preferred": preferred_colors,
            "type_phrase": type_phrase,
            "warehouse": warehouse,
        }
        matches_df = stored_marts.search_marts(spark, tmp_path, **options)
        return collect_sorted_tuples(matches_df, "place", "commander_name", *columns)

    color_and_type_matches = search(
        "WU", "Elf", "num_recommended_cards", "best_card", "best_synergy_score"
    )
    assert color_and_type_matches == [
        (1, "Bran", 4, "Echo", 0.5),
        (2, "Aria", 1, None, None),
    ]
    assert search("WU", "") == [(1, "Bran"), (2, "Edda"), (3, "Aria")]
    assert search("", "Elf") == [(1, "Cora"), (2, "Dorn"), (3, "Bran"), (4, "Aria")]


def test_commander_filter_is_pushed_down_to_scan(
    spark, tmp_path, warehouse, monkeypatch
):
    def get_commander_cards(commander: str):
        options = {"commander": commander, "warehouse": warehouse}
        return stored_marts.stored_cards_for_commander(spark, tmp_path, **options)

    expected = [(1, "Echo"), (2, "Twin"), (3, "Dud"), (4, "Blank")]
    assert (
        collect_sorted_tuples(get_commander_cards("Bran"), "place", "card_name")
        == expected
    )
    assert get_commander_cards("Nobody").isEmpty()
    monkeypatch.setattr("deckwright.plans.mart_answers.number_rows", lambda df, *_: df)
    assert "EqualTo(commander_oracle_id,Bran)" in get_physical_plan(
        get_commander_cards("Bran")
    )


def test_starter_decks_fill_slots_from_stored_type_counts(spark, tmp_path):
    candidate_cards = {
        "Aria": ("Creature", 9),
        "Bear": ("Creature // Land", 5),
        "Cat": ("Creature", 5),
        "Dryad": ("Land Creature", None),
        "Edict": ("Sorcery // Creature", 1),
        "Fog": (None, 9),
        "Glade": ("Land", 0),
    }
    entries = [
        {
            "name": name,
            "type_line": type_line,
            "num_decks": num_decks,
            "potential_decks": 10,
        }
        for name, (type_line, num_decks) in candidate_cards.items()
    ]
    type_counts = {
        "Aria": (1, 36),
        "Bran": (50, 50),
        "Cora": (None, 36),
        "Dorn": (0, 99),
    }
    responses = [
        response
        for index, (name, (num_creatures, num_lands)) in enumerate(type_counts.items())
        for response in rows.make_successful_responses(
            100 * index,
            name,
            commander_data={
                "rank": index,
                "type_counts": {"creature": num_creatures, "land": num_lands},
            },
            top_cards={"Top Cards": entries},
        )
    ]
    card_documents = [
        rows.make_document(index, rows.make_card(name, name, leads=True))
        for index, name in enumerate(type_counts)
    ]
    data_dir = rows.write_source_tables(
        tmp_path / "raw", card_documents=card_documents, lookup_responses=responses
    )
    warehouse = str(tmp_path / "warehouse")

    starter_decks_df = stored_marts.starter_decks_from_marts(
        spark, data_dir, warehouse=warehouse
    )
    assert collect_sorted_tuples(
        starter_decks_df, "commander_name", "card_group", "place", "slots", "card_name"
    ) == [
        ("Aria", "creature", 1, 1, "Bear"),
        ("Aria", "land", 1, 36, "Glade"),
        ("Aria", "land", 2, 36, "Dryad"),
        ("Aria", "other", 1, 62, "Edict"),
        ("Dorn", "land", 1, 99, "Glade"),
        ("Dorn", "land", 2, 99, "Dryad"),
    ]
    options = {"commander": "Dorn", "warehouse": warehouse}
    assert (
        stored_marts.starter_decks_from_marts(
            spark, tmp_path / "gone", **options
        ).count()
        == 2
    )
    commanders_df = Warehouse.at(spark, warehouse).table("commanders").read()
    assert collect_sorted_tuples(commanders_df, "commander_data__rank", "name") == list(
        enumerate(type_counts)
    )


def test_refresh_preview_lists_changes_without_publishing(spark, tmp_path):
    published_rows = [
        rows.make_list_row("p1", "land", 0, name="Bolt", synergy=0.25),
        rows.make_list_row("p1", "land", 1, name="Unknown"),
        rows.make_list_row("p1", "land", 2, name=None),
    ]
    data_dir = rows.write_source_tables(
        tmp_path / "raw", **build_small_dataset() | {"commander_lists": published_rows}
    )
    warehouse = str(tmp_path / "published")
    models.run_transform_models(spark, data_dir, warehouse=warehouse)
    with record_commits() as commits:
        changes_df = stored_marts.mart_changes(spark, data_dir, warehouse=warehouse)
    assert commits and not any(path.startswith("published/") for path in commits)
    assert collect_sorted_tuples(
        changes_df, "name", "change", "old_score", "new_score", "new_high_synergy"
    ) == [
        (None, "dropped", None, None, None),
        ("Aria", "rescored", 0.25, 0.375, 1),
        ("Bolt", "rescored", 0.25, 0.5, None),
        ("Cora", "dropped", None, None, None),
    ]
    models.refresh_raw_to_marts(spark, data_dir, warehouse=warehouse)
    assert stored_marts.mart_changes(spark, data_dir, warehouse=warehouse).isEmpty()
