"""Tests for warehouse jobs: reports, failure recovery and idempotency."""

import json

import pytest

from deckwright.errors import (
    ConfigurationError,
    FailedChecksError,
    IncompleteEnrichmentError,
    MissingColumnError,
    NoDownloadError,
)
from deckwright.jobs.cards import CardLoadReport, load_card_files, load_cards
from deckwright.jobs.checks import validate_sources
from deckwright.jobs.enrichment import enrich
from deckwright.jobs.publish import publish
from deckwright.jobs.refresh import refresh
from deckwright.queries import card_load, enrichment
from deckwright.sources.database import Database
from deckwright.sources.schemas import CARD_FIELDS, ENRICHMENT_FIELDS
from deckwright.sources.warehouse import Destinations
from tests.support import rows
from tests.support.results import collect_sorted_tuples
from tests.support.small_world import build_small_dataset
from tests.support.stops import Stopped, record_commits, fail_at_commit


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return rows.write_source_tables(
        tmp_path_factory.mktemp("jobs"), **build_small_dataset()
    )


@pytest.fixture
def raw(spark, data_dir) -> Database:
    return Database(spark, data_dir)


@pytest.fixture
def destinations(spark, tmp_path) -> Destinations:
    return Destinations.at(spark, tmp_path / "local", tmp_path / "cloud")


def snapshot_warehouse(warehouse) -> dict:
    return {
        name: collect_sorted_tuples(table.read())
        for name, table in warehouse.written_tables().items()
    }


def test_card_load_reports_counts_and_commits_to_cloud_first(raw, destinations):
    with record_commits() as commits:
        report = load_cards(raw, destinations)
    assert report == CardLoadReport(rows.DOWNLOAD_URI, read=6, rejected=3, kept=3)
    assert commits == ["cloud/cards/oracle_cards", "local/cards/oracle_cards"]
    assert snapshot_warehouse(destinations.cloud) == snapshot_warehouse(
        destinations.local
    )
    cards_df = destinations.local.table("oracle_cards").read()
    assert collect_sorted_tuples(
        cards_df, "name", "scryfall_id", "card_details.commander"
    ) == [
        ("Aria", None, True),
        ("Bolt", "reprint", False),
        ("Cora", None, True),
    ]


def test_card_load_without_download_writes_nothing(spark, tmp_path, destinations):
    raw_dir = rows.write_source_tables(
        tmp_path / "raw", bulk_manifests=[rows.make_manifest(1, body="{}")]
    )
    with pytest.raises(NoDownloadError):
        load_cards(Database(spark, raw_dir), destinations)
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


def test_card_load_from_bulk_files_keeps_last_printing(spark, tmp_path, destinations):
    bulk_dir = tmp_path / "files"
    bulk_dir.mkdir()
    for filename, printing_ids in {
        "1.json": ["a", "b", "c"],
        "2.json": ["e", "d"],
    }.items():
        bodies = [
            rows.make_document(0, {"oracle_id": "o1", "id": id_})["body"]
            for id_ in printing_ids
        ]
        (bulk_dir / filename).write_text(
            json.dumps([*map(json.loads, bodies), {"oracle_id": "o2"}])
        )
    report = load_card_files(spark, str(bulk_dir), destinations, "local")
    assert (report.read, report.kept) == (7, 1)
    assert collect_sorted_tuples(
        destinations.local.table("oracle_cards").read(), "scryfall_id"
    ) == [("d",)]


def test_upsert_recovers_from_failed_commit_and_is_idempotent(
    spark, data_dir, tmp_path
):
    def run_upsert() -> list[tuple]:
        change_log_df = card_load.upsert_oracle_cards(
            spark, data_dir, warehouse=str(tmp_path)
        )
        return collect_sorted_tuples(change_log_df, "name", "action", "changed_fields")

    with fail_at_commit("oracle_cards", skip=1), pytest.raises(Stopped):
        run_upsert()
    assert run_upsert() == [
        ("Aria", "same", None),
        ("Bolt", "insert", None),
        ("Cora", "update", "mana_cost"),
        ("Dire", "delete", None),
    ]
    assert run_upsert() == [(name, "same", None) for name in ("Aria", "Bolt", "Cora")]


def test_strict_enrichment_fails_before_writing(raw, destinations, tmp_path):
    with pytest.raises(IncompleteEnrichmentError, match="'Cora' lacks top_lands"):
        enrich(raw, raw, destinations)
    with pytest.raises(ConfigurationError):
        enrich(raw, raw, destinations, "elsewhere", strict=False)
    assert not list(tmp_path.iterdir())


def test_enrichment_quarantines_incomplete_commanders(raw, destinations, tmp_path):
    report = enrich(raw, raw, destinations, "cloud", strict=False)
    assert (report.enriched, report.set_aside) == (1, 1)
    assert [path.name for path in tmp_path.iterdir()] == ["cloud"]
    tables = {
        name: table.read()
        for name, table in destinations.cloud.written_tables().items()
    }
    assert collect_sorted_tuples(tables["commanders_set_aside"]) == [
        ("o3", "Cora", ["top_lands"])
    ]
    (parent,) = tables["commanders"].collect()
    assert {*CARD_FIELDS, *ENRICHMENT_FIELDS} <= set(parent.asDict())
    assert parent.load_id == report.load_id
    children_df = tables["commander_lists"]
    assert collect_sorted_tuples(
        children_df, "parent_id", "header", "list_idx", "name"
    ) == [
        (parent.row_id, "high_synergy_cards", 0, "Bolt"),
        (parent.row_id, "instants", 0, "Bolt"),
        (parent.row_id, "instants", 1, "Unknown"),
    ]
    assert children_df.select("row_id").distinct().count() == 3


def test_select_commanders_raises_on_missing_commander_flag(spark, raw, tmp_path):
    cards_df = raw.read("oracle_cards").drop("card_details")
    cards_df.write.parquet(str(tmp_path / "oracle_cards.parquet"))
    with pytest.raises(MissingColumnError, match="commander flag"):
        enrichment.select_commanders(spark, tmp_path)


def test_merge_recovers_from_failed_commit_and_is_idempotent(spark, data_dir, tmp_path):
    def run_merge() -> list[tuple]:
        entries_df = enrichment.merge_commander_lists(
            spark, data_dir, warehouse=str(tmp_path)
        )
        return collect_sorted_tuples(
            entries_df, "parent_id", "header", "name", "origin"
        )

    with fail_at_commit("commander_lists", skip=1), pytest.raises(Stopped):
        run_merge()
    expected = [
        ("p1", "high_synergy_cards", "Bolt", "fresh"),
        ("p1", "instants", "Bolt", "fresh"),
        ("p1", "instants", "Unknown", "fresh"),
        ("p3", "lands", "Dire", "stored"),
    ]
    assert run_merge() == expected
    assert run_merge() == expected


def test_publish_retry_succeeds_after_failed_commit(raw, destinations):
    with fail_at_commit("commanders", skip=1), pytest.raises(Stopped):
        publish(raw, destinations)
    assert list(destinations.cloud.written_tables()) == ["oracle_cards"]
    with record_commits() as commits:
        report_df = publish(raw, destinations)
    assert [commit.split("/")[0] for commit in commits] == ["local"] * 3 + ["cloud"] * 3
    counts = [("commander_lists", 2, 2), ("commanders", 2, 2), ("oracle_cards", 3, 3)]
    assert collect_sorted_tuples(report_df) == [
        (target, *count) for target in ("cloud", "local") for count in counts
    ]


def test_refresh_builds_all_models_and_preserves_marts_on_failure(
    spark, raw, destinations
):
    report = refresh(raw, destinations)
    assert len(report.models) == 17
    assert all(spark.catalog.tableExists(model.name) for model in report.models)
    assert spark.table("stg_commander_top_instants").count() == 2
    mart_df = spark.sql(
        "SELECT card_name, mana_cost, synergy_score FROM card_recommendations"
    )
    assert collect_sorted_tuples(mart_df) == [
        ("Bolt", "{R}", 0.5),
        ("Unknown", None, None),
    ]

    snapshot = snapshot_warehouse(destinations.local)
    with record_commits() as commits, pytest.raises(IncompleteEnrichmentError):
        refresh(raw, destinations, strict=True)
    assert commits == ["local/cards/oracle_cards"]
    refresh(raw, destinations)
    assert snapshot_warehouse(destinations.local) == snapshot


def test_validate_sources_runs_all_checks_before_raising(spark, raw, odd_dir):
    with pytest.raises(
        FailedChecksError, match="card_id_unique.*inclusion_rate_in_range"
    ):
        validate_sources(Database(spark, odd_dir))
    with pytest.raises(FailedChecksError, match="checks: card_id_unique$"):
        validate_sources(raw)
