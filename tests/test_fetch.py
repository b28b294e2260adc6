"""Tests for fetching lookups. All providers are fakes, and no test uses the network."""

import pytest

from deckwright.jobs.fetch import fetch_lookups
from deckwright.plans.lookup_health import audit_retry_backoff
from deckwright.sources.database import Database
from deckwright.sources.provider import create_url_provider
from deckwright.sources.schemas import ENRICHMENT_FIELDS
from tests.support import rows
from tests.support.results import collect_sorted_tuples


@pytest.fixture
def raw(spark, tmp_path) -> Database:
    names = {"o1": "Aria", "o2": "Aria", "o3": None}
    commanders = [
        rows.make_card(oracle_id, name, leads=True) for oracle_id, name in names.items()
    ]
    rows.append_parquet_file(
        tmp_path, "oracle_cards", [*commanders, rows.make_card("o4", "Bolt")]
    )
    return Database(spark, tmp_path)


def make_scripted_provider(**responses: list[tuple]):
    """Build a provider that returns each lookup's given responses in order, defaulting to success."""

    def provider(lookup: str, name: str) -> tuple:
        pending = responses.get(lookup)
        return pending.pop(0) if pending else (200, "{}")

    return provider


def test_retries_failed_requests_with_backoff_up_to_max_attempts(raw, tmp_path):
    provider = make_scripted_provider(
        get_top_cards=[(None, None), (200, '{"cut": ')],
        get_top_lands=[(503, "busy")] * 9,
    )
    assert fetch_lookups(raw, tmp_path, provider, connections=2, first_wait=0.05) == 1

    responses_df = raw.read("lookup_responses")
    assert (
        responses_df.select("response_id").distinct().count()
        == len(ENRICHMENT_FIELDS) + 4
    )
    retried_df = responses_df.filter("lookup IN ('get_top_cards', 'get_top_lands')")
    assert collect_sorted_tuples(retried_df, "lookup", "attempt", "http_status") == [
        *(
            ("get_top_cards", attempt, status)
            for attempt, status in enumerate([None, 200, 200], 1)
        ),
        *(("get_top_lands", attempt, 503) for attempt in (1, 2, 3)),
    ]
    audit = collect_sorted_tuples(
        audit_retry_backoff(responses_df, 0.05),
        "attempt",
        "retries",
        "too_early",
        "needless",
    )
    assert audit == [(2, 2, 0, 0), (3, 2, 0, 0)]


def test_resumed_run_fetches_only_pending_lookups(raw, tmp_path):
    *completed, exhausted, in_progress, unstarted = ENRICHMENT_FIELDS
    failures = [(exhausted, 1), (exhausted, 2), (exhausted, 3), (in_progress, 1)]
    existing_responses = rows.make_successful_responses(0, "Aria")[: len(completed)] + [
        rows.make_response(
            50 + offset, "Aria", field, {}, attempt=attempt, http_status=429
        )
        for offset, (field, attempt) in enumerate(failures)
    ]
    rows.append_parquet_file(tmp_path, "lookup_responses", existing_responses)

    assert (
        fetch_lookups(
            raw, tmp_path, make_scripted_provider(), resume=True, first_wait=0
        )
        == 1
    )
    added_df = raw.read("lookup_responses").filter("response_id NOT BETWEEN 0 AND 99")
    assert collect_sorted_tuples(added_df, "attempt", "lookup") == [
        (1, f"get_{unstarted}"),
        (2, f"get_{in_progress}"),
    ]
    assert fetch_lookups(raw, tmp_path, make_scripted_provider()) == 2


def test_url_provider_escapes_names_and_returns_none_without_response(tmp_path):
    (tmp_path / "get_top_cards-O'Hara, #1?").write_text("{}")
    provider = create_url_provider(tmp_path.as_uri() + "/{lookup}-{name}")
    assert provider("get_top_cards", "O'Hara, #1?") == (200, "{}")
    assert provider("get_top_cards", "Nobody") == (None, None)
