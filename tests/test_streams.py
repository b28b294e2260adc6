"""Check that live tables converge to the expected result despite out-of-order data and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from deckwright.queries.catalog import get_all_queries
from deckwright.queries.sql import build_expected_sql
from deckwright.sources.database import Database
from deckwright.sources.locations import Location
from deckwright.sources.tables import Table
from deckwright.streaming import live_table
from deckwright.streaming.decks import (
    DECK_IDS_PER_RANGE,
    DeckInclusion,
    TrendingCommanders,
)
from deckwright.streaming.lookups import BestRecommendations
from tests.support import rows
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import (
    assert_same_rows,
    count_files_read,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.stops import fail_at_commit

STREAMED_TABLES = ("card_documents", "lookup_responses", "decks", "deck_cards")
FAILURE_POINTS = [
    (name, "table") for name in get_all_queries() if name.startswith("stream_")
]


@pytest.mark.parametrize(
    ("name", "stop"), [*FAILURE_POINTS, ("stream_deck_inclusion", "decks")]
)
def test_stream_matches_reference_sql_after_commit_failure(spark, tmp_path, name, stop):
    """Rows are in random order, so duplicates, deck headers and deck lines span all batches."""
    tables = generate_edge_case_tables(seed=2)
    data_dir = rows.write_source_tables(
        tmp_path / "landing", oracle_cards=tables["oracle_cards"]
    )

    def append_batch(batch_index: int) -> None:
        for table in STREAMED_TABLES:
            rows.append_parquet_file(data_dir, table, tables[table][batch_index::3])

    def run_stream():
        return get_all_queries()[name](spark, data_dir, folder=str(tmp_path / "live"))

    append_batch(0)
    run_stream()
    append_batch(1)
    with fail_at_commit(stop), pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    append_batch(2)
    assert_same_rows(
        run_stream().toArrow(), run_sql(data_dir, build_expected_sql(name))
    )


def test_batch_replay_is_idempotent_after_failure_before_checkpoint(spark, tmp_path):
    class FailAfterWrite(TrendingCommanders):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

    def run_stream(table_cls):
        decks_stream = Database(spark, tmp_path).stream("decks", files_per_batch=1)
        return table_cls(
            decks_stream, weeks=1, limit=5, folder=tmp_path / "live"
        ).catch_up()

    rows.append_parquet_file(
        tmp_path, "decks", [rows.make_deck(1, "Aria"), rows.make_deck(2, "Aria")]
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_stream(FailAfterWrite)
    rows.append_parquet_file(
        tmp_path, "decks", [rows.make_deck(2, "Aria"), rows.make_deck(3, "Aria")]
    )
    assert collect_sorted_tuples(
        run_stream(TrendingCommanders), "commander_name", "num_decks"
    ) == [("Aria", 3)]


def test_running_stream_removes_stale_cards_and_ignores_late_responses(spark, tmp_path):
    database = Database(spark, rows.write_source_tables(tmp_path))
    list_types_df, cards_df = database.read_all("list_types", "oracle_cards")
    recommendations = BestRecommendations(
        database.stream("lookup_responses"), list_types_df, cards_df
    )

    def ingest_and_get_card_names(response_id: int, *card_names: str) -> list[str]:
        sections = {"Lands": [{"name": name} for name in card_names]}
        response = rows.make_response(response_id, "Aria", "top_lands", sections)
        rows.append_parquet_file(tmp_path, "lookup_responses", [response])
        query.processAllAvailable()
        return [
            name
            for (name,) in collect_sorted_tuples(recommendations.read(), "card_name")
        ]

    query = recommendations.start("100 milliseconds")
    try:
        assert ingest_and_get_card_names(2, "Cave", "Grove") == ["Cave", "Grove"]
        assert ingest_and_get_card_names(3) == []
        assert ingest_and_get_card_names(1, "Marsh") == []
    finally:
        query.stop()
    assert all(
        spark.conf.get(key, None) is None for key in live_table.STATE_STORE_DEFAULTS
    )


def test_compaction_limits_part_count_and_rewrites(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)))
    parts_by_batch = []
    for batch_id in range(8):
        live_table.append_and_compact(
            table, spark.range(batch_id + 1), batch_id, lambda df: df.distinct()
        )
        parts_by_batch.append(table.current().folders)
    assert [len(parts) for parts in parts_by_batch] == [1, 1, 2, 1, 2, 2, 3, 1]
    assert parts_by_batch[3][0] == parts_by_batch[6][0]
    assert collect_sorted_tuples(table.read()) == [(row_id,) for row_id in range(8)]


def test_stream_without_input_files_returns_no_rows(spark, tmp_path):
    for table in ("decks", "deck_cards"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert get_all_queries()["stream_deck_inclusion"](spark, tmp_path).count() == 0


def test_single_deck_batch_reads_one_deck_store_file(spark, tmp_path):
    deck_ids = [range_index * DECK_IDS_PER_RANGE for range_index in range(40)]
    rows.append_parquet_file(
        tmp_path, "decks", [rows.make_deck(deck_id, "Aria") for deck_id in deck_ids]
    )
    rows.append_parquet_file(
        tmp_path,
        "deck_cards",
        [rows.make_deck_lines(deck_id, None, ["Bolt"])[0] for deck_id in deck_ids],
    )
    deck_inclusion = DeckInclusion(
        *map(Database(spark, tmp_path).stream, ("decks", "deck_cards"))
    )
    deck_inclusion.catch_up()

    def count_files_for_decks(*requested_ids: int) -> int:
        return count_files_read(
            deck_inclusion.stored_decks(
                spark.createDataFrame(zip(requested_ids), "deck_id long")
            )
        )

    assert (count_files_for_decks(deck_ids[7]), count_files_for_decks(*deck_ids)) == (
        1,
        40,
    )
    rows.append_parquet_file(
        tmp_path,
        "deck_cards",
        rows.make_deck_lines(deck_ids[7], None, ["Bolt", "Late"]),
    )
    assert collect_sorted_tuples(
        deck_inclusion.catch_up(), "card_name", "num_decks"
    ) == [("Bolt", 40), ("Late", 1)]
