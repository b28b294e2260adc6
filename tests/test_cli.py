"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from deckwright.cli import main
from deckwright.queries.catalog import get_all_queries
from deckwright.queries.sql import list_sql_queries
from deckwright.sources.warehouse import Warehouse
from tests.support.results import collect_sorted_tuples
from tests.support.rows import write_source_tables
from tests.support.small_world import build_small_dataset


def test_end_to_end_from_raw_files_to_mart_query(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    options = [
        "--raw",
        write_source_tables(tmp_path / "raw", **build_small_dataset()),
        "--warehouse",
        warehouse,
    ]
    assert main(["load-cards", *options]) == 1, "the cloud destination has no path"
    options += ["--destination", "local"]
    assert main(["transform", "--warehouse", warehouse]) == 1, "nothing is loaded yet"
    assert main(["load-cards", *options]) == 0
    assert main(["enrich", *options]) == 1, "one commander is incomplete"
    assert main(["enrich", *options, "--set-aside"]) == 0
    assert (
        main(["check", "--tables", f"{warehouse}/cards", f"{warehouse}/enrichment"])
        == 0
    )
    assert main(["transform", "--warehouse", warehouse]) == 0
    assert "int_commander_card_recommendations" in capsys.readouterr().out

    statement = """
        SELECT commander_name, num_recommended_cards, child.name
        FROM commander_recommendations
        JOIN stg_commanders USING (oracle_id)
        JOIN commanders__high_synergy_cards__high_synergy_cards child
            ON child.parent_id = stg_commanders.row_id
    """
    output = str(tmp_path / "answer")
    assert main(["sql", "--warehouse", warehouse, "--output", output, statement]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output)) == [("Aria", 2, "Bolt")]


def test_cloud_only_run_enriches_cards_in_cloud_warehouse(spark, tmp_path):
    raw, local, cloud = (str(tmp_path / name) for name in ("raw", "local", "cloud"))
    write_source_tables(raw, **build_small_dataset())
    options = [
        "--raw",
        raw,
        "--warehouse",
        local,
        "--cloud",
        cloud,
        "--destination",
        "cloud",
    ]
    assert main(["load-cards", *options]) == 0
    assert main(["enrich", *options, "--set-aside"]) == 0
    assert collect_sorted_tuples(
        Warehouse.at(spark, cloud).table("commanders").read(), "name"
    ) == [("Aria",)]
    assert not (tmp_path / "local").exists()


def test_write_query_requires_warehouse_option(small_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "build_card_recommendations", "--tables", small_dir])
    assert "required: --warehouse" in capsys.readouterr().err


def test_failed_checks_return_nonzero_exit_code(spark, odd_dir):
    assert main(["check", "--tables", odd_dir]) == 1


def test_query_accepts_keyword_arguments_as_options(spark, small_dir, tmp_path):
    output = str(tmp_path / "answer")
    options = ["--tables", small_dir, "--percentiles", "10", "90", "--output", output]
    assert main(["query", "approx_synergy_quantiles", *options]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(output).select("percentile").distinct()
    ) == [(10,), (90,)]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    assert (
        set(list_sql_queries())
        <= set(get_all_queries())
        <= set(capsys.readouterr().out.split())
    )
