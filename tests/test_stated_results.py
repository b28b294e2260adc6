"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deckwright.queries.catalog import get_all_queries
from deckwright.queries.sql import build_expected_sql, list_sql_queries
from tests.support.results import assert_same_rows, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since one query on small tables underutilizes Spark."""
    data_dirs = {"sample": small_dir, "odd": odd_dir, "empty": empty_dir}

    # Disable auto-broadcast so the edge-case tables use shuffle joins, as large tables would.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")

    def run_case(name: str, tables: str):
        result_df = get_all_queries()[name](
            no_broadcast_spark if tables == "odd" else spark, data_dirs[tables]
        )
        expected = run_sql(data_dirs[tables], build_expected_sql(name))
        return get_physical_plan(result_df), result_df.toArrow(), expected

    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case.name: pool.submit(run_case, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, outcomes, name, tables):
    plan, actual, expected = outcomes[request.node.name].result()
    assert_same_rows(actual, expected)
    assert actual.num_rows or tables != "odd", f"the odd tables do not exercise {name}"
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
