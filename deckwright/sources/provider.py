"""Call the statistics provider from the executors and record each attempt as a row."""

import json
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.sources.schemas import SOURCE_SCHEMAS

# Maps (lookup, commander name) to (HTTP status, body). A status of None means no response.
Provider = Callable[[str, str], tuple[int | None, str | None]]

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# Maximum attempts per request. The backoff doubles with each retry.
MAX_ATTEMPTS = 3
INITIAL_BACKOFF_SECONDS = 1.0


def create_url_provider(template: str, timeout_seconds: float = 30) -> Provider:
    """Create a provider that fetches the URL `template`, substituting `{lookup}` and `{name}`."""

    def fetch(lookup: str, name: str) -> tuple[int | None, str | None]:
        url = template.format(lookup=lookup, name=quote(name, safe=""))
        try:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.status or HTTP_OK, response.read().decode(
                    errors="replace"
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    return fetch


def fetch_lookup_responses(
    requests_df: DataFrame,
    provider: Provider,
    run_id: int,
    max_connections: int,
    initial_backoff: float,
) -> DataFrame:
    """Call the provider for each request and return one `lookup_responses` row per attempt.

    `requests_df` must have `commander_name`, `lookup` and `attempts_made` columns. At most
    `max_connections` requests run concurrently. Every action on the result calls the provider
    again, so write it once and read it back.
    """
    schema = SOURCE_SCHEMAS["lookup_responses"][1:]

    def is_json_object(body: str | None) -> bool:
        try:
            return isinstance(json.loads(body or ""), dict)
        except ValueError:
            return False

    def fetch_with_retries(
        name: str, lookup: str, attempts_made: int
    ) -> Iterator[tuple]:
        for attempt in range(attempts_made + 1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                time.sleep(initial_backoff * 2 ** (attempt - 2))
            requested_at = datetime.now(UTC)
            status, body = provider(lookup, name)
            yield run_id, name, lookup, attempt, requested_at, status, body
            if status == HTTP_OK and is_json_object(body):
                return

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                yield pd.DataFrame(fetch_with_retries(*request), columns=schema.names)

    response_id = F.xxhash64("run_id", "commander_name", "lookup", "attempt").alias(
        "response_id"
    )
    return (
        requests_df.where(F.col("attempts_made") < MAX_ATTEMPTS)
        .select("commander_name", "lookup", "attempts_made")
        .repartition(max_connections, "commander_name", "lookup")
        .mapInPandas(fetch_partition, schema)
        .select(response_id, "*")
    )
