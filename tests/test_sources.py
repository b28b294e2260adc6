"""Tests for reading and writing tables and files."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError, MissingTableError, WriteConflictError
from deckwright.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_run_folder,
    get_shared_folder,
)
from deckwright.sources.card_files import (
    download_key,
    read_json_arrays,
    read_json_lines,
    write_download_index,
    write_json_lines,
)
from deckwright.sources.child_tables import child_table, union_child_tables
from deckwright.sources.database import Database
from deckwright.sources.list_types import STANDARD_LISTS, load_list_types
from deckwright.sources.locations import Location
from deckwright.sources.schemas import LIST_FIELDS, SOURCE_SCHEMAS
from deckwright.sources.tables import Table
from deckwright.sources.warehouse import Destinations, Warehouse
from tests.support import rows
from tests.support.results import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Location(spark, str(tmp_path / "numbers")))


def make_failing_df(spark):
    failing_expr = F.when(
        F.col("id") == 7, F.raise_error("stopped on purpose")
    ).otherwise(F.col("id"))
    return spark.range(0, 8, numPartitions=4).select(failing_expr.alias("id"))


def test_reads_use_snapshot_isolation(spark, table):
    snapshot_df = table.replace(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    table.commit(table.prepare(spark.range(1), keep=table.current().folders))
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_tuples(table.read()) == [(0,), (10,), (11,)]


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(make_failing_df(spark))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(1))
    table.prepare(spark.range(5))
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_second_concurrent_commit_raises_write_conflict(spark, table):
    first_write = table.prepare(spark.range(1))
    second_write = table.prepare(spark.range(2))
    table.commit(first_write)
    with pytest.raises(WriteConflictError):
        table.commit(second_write)
    assert table.read().count() == 1


def test_unused_folders_exclude_current_version_and_pending_writes(spark, table):
    table.replace(spark.range(1))
    stale_folders = table.current().folders
    table.replace(spark.range(2))
    table.prepare(spark.range(3))
    assert [folder.name for folder in table.unused_folders()] == stale_folders


def test_multi_table_replace_commits_only_if_all_writes_succeed(spark, tmp_path):
    warehouse = Warehouse.at(spark, tmp_path)
    warehouse.replace(commanders=spark.range(1), oracle_cards=spark.range(1))
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.replace(
            commanders=spark.range(5), oracle_cards=make_failing_df(spark)
        )
    assert [table.read().count() for table in warehouse.written_tables().values()] == [
        1,
        1,
    ]


def test_destinations_list_local_first_and_reject_unknown_names(spark):
    destinations = Destinations.at(spark)
    assert list(destinations.select()) == ["local", "cloud"]
    assert destinations.home("cloud") == destinations.cloud
    with pytest.raises(ConfigurationError, match="Unknown destination"):
        destinations.select("Local")


def test_database_searches_folders_in_order(spark, tmp_path, small_dir):
    rows.append_parquet_file(
        tmp_path, "commanders", [rows.make_commander("row", "id", "Aria")]
    )
    database = Database(spark, [tmp_path, small_dir])
    assert database.read("commanders").count() == 1
    for name, schema in SOURCE_SCHEMAS.items():
        assert dict(database.read_as_stored(name).dtypes) == dict(
            database.read(name).dtypes
        )
        assert database.read(name).columns == schema.names
    with pytest.raises(MissingTableError, match="decks"):
        Database(spark, tmp_path).read("decks")


def test_list_types_fall_back_to_standard_lists_when_table_is_missing(
    spark, tmp_path, small_dir
):
    for data_dir in (tmp_path, small_dir):
        assert load_list_types(Database(spark, data_dir).read("list_types")) == list(
            STANDARD_LISTS
        )
    assert sorted(list_type.field for list_type in STANDARD_LISTS) == sorted(
        LIST_FIELDS
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > existing_checkpoints
    assert new_run_folder(spark, "job").startswith(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_malformed_document_does_not_affect_other_lines(spark, tmp_path):
    # Synthetic data: only the first and last bodies are valid JSON.
    bodies = [
        '{\n"name":\r\n"A\\nB"}',
        '{"games": ["paper"]',
        "<p>\n{}",
        None,
        "",
        '{"name": "Z"}',
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(bodies)), "line_id long, body string"
    )
    output_dir = str(tmp_path / "lines")
    assert write_json_lines(documents_df, output_dir) == len(bodies)
    assert collect_sorted_tuples(
        read_json_lines(spark, output_dir), "line_id", "card.name"
    ) == [(0, "A\nB"), (5, "Z")]


def test_write_json_lines_compresses_output_and_limits_records_per_file(
    spark, tmp_path
):
    body = json.dumps({"name": "Bolt", "oracle_text": "Deal 3 damage to any target."})
    documents_df = (
        spark.range(0, 30_000, 1, 1).toDF("line_id").withColumn("body", F.lit(body))
    )
    output_dir = tmp_path / "lines"
    assert write_json_lines(documents_df, str(output_dir)) == 30_000
    assert (
        read_json_lines(spark, str(output_dir)).filter("card.name = 'Bolt'").count()
        == 30_000
    )
    file_sizes = [file.stat().st_size for file in output_dir.glob("part-*")]
    assert len(file_sizes) == 2 and sum(file_sizes) < 30_000 * len(body) / 10


def test_read_json_arrays_raises_on_corrupt_file(spark, tmp_path):
    content = json.dumps(
        [{"name": "Éclair", "games": []}, {"cmc": 2, "other": {}}], indent=1
    )
    (tmp_path / "cards.json").write_text(content)
    cards_df = read_json_arrays(spark, str(tmp_path)).select(
        "card.name", "card.cmc", "card.games"
    )
    assert collect_sorted_tuples(cards_df) == [(None, 2.0, None), ("Éclair", None, [])]
    # Simulate an interrupted download with a truncated file.
    (tmp_path / "more.json").write_text(content[:-9])
    with pytest.raises(Exception, match="more.json"):
        read_json_arrays(spark, str(tmp_path)).collect()


def test_child_table_reads_only_requested_list(spark, tmp_path, small_dir):
    entries_df = Database(spark, small_dir).read("commander_lists")
    stored_df = (
        Warehouse.at(spark, tmp_path).table("commander_lists").replace(entries_df)
    )
    lands_df = child_table(stored_df, "commanders__top_lands__lands")
    assert (
        lands_df.count()
        == entries_df.filter("field = 'top_lands' AND header = 'lands'").count()
        > 0
    )
    assert "EqualTo(field,top_lands)" in get_physical_plan(lands_df)
    fields_per_file_df = stored_df.groupBy(F.input_file_name()).agg(
        F.count_distinct("field").alias("fields")
    )
    assert {row.fields for row in fields_per_file_df.collect()} == {1}
    with pytest.raises(ConfigurationError):
        child_table(stored_df, "lands")


def test_arbitrary_strings_round_trip_as_partition_keys(spark, tmp_path):
    fields = [
        ("",),
        (" ",),
        ("007",),
        ("__HIVE_DEFAULT_PARTITION__",),
        ("a/b=c",),
        ("x" * 300,),
    ]
    table = Warehouse.at(spark, tmp_path).table("commander_lists")
    entries_df = spark.createDataFrame(fields, "field string").withColumn(
        "list_idx", F.lit(0)
    )
    assert collect_sorted_tuples(table.replace(entries_df), "field") == fields


def test_bulk_files_preserve_empty_and_long_download_uris(spark, tmp_path):
    uris_df = spark.createDataFrame(
        [("",), ("https://bulk.example/" * 15,)], "download_uri string"
    )
    write_download_index(uris_df, str(tmp_path))
    for uri, key in uris_df.select("*", download_key(F.col("download_uri"))).collect():
        (tmp_path / f"download={key}").mkdir()
        (tmp_path / f"download={key}" / "cards.json").write_text(
            json.dumps([{"name": uri}])
        )
    actual = collect_sorted_tuples(
        read_json_arrays(spark, str(tmp_path)), "download_uri", "card.name"
    )
    assert actual == [uri * 2 for uri in collect_sorted_tuples(uris_df)]


def test_child_tables_with_schema_drift_are_unioned_by_name(spark, tmp_path):
    drifted_tables = {
        "commanders__top_lands__lands": (
            "num_decks string, parent_id string",
            ("7", "p"),
        ),
        "commanders__new_cards__new_cards": (
            "parent_id string, trend string",
            ("q", "rising"),
        ),
    }
    database = Database(spark, tmp_path)
    assert union_child_tables(database, STANDARD_LISTS).count() == 0
    for name, (schema, row) in drifted_tables.items():
        spark.createDataFrame([row], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    union_df = union_child_tables(database, STANDARD_LISTS)
    assert collect_sorted_tuples(
        union_df, "parent_id", "recommendation_type", "num_decks", "synergy", "trend"
    ) == [
        ("p", "land", 7, None, None),
        ("q", "new_card", None, None, "rising"),
    ]
