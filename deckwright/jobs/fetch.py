"""Fetch enrichment lookups for every commander and store the provider's raw responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.plans.lookup_health import owed_lookups, plan_lookups
from deckwright.session import materialize, new_run_folder
from deckwright.sources.database import Database
from deckwright.sources.locations import Location
from deckwright.sources.provider import (
    INITIAL_BACKOFF_SECONDS,
    Provider,
    fetch_lookup_responses,
)
from deckwright.sources.schemas import ENRICHMENT_FIELDS, SOURCE_SCHEMAS
from deckwright.sources.tables import Table

log = logging.getLogger(__name__)

# Target calls per connection between writes. An interruption loses at most one batch.
CALLS_PER_BATCH = 2000


def fetch_lookups(
    card_database: Database,
    raw_folder: str,
    provider: Provider,
    resume: bool = False,
    connections: int = 8,
    first_wait: float = INITIAL_BACKOFF_SECONDS,
) -> int:
    """Append a run's responses to `lookup_responses` in `raw_folder` and return its `run_id`.

    With `resume`, continue the latest run and fetch only its pending lookups. A permanently
    failed call does not stop the others; the enrichment job handles the failure downstream.
    """
    spark = card_database.spark
    cards = card_database.read_as_stored("oracle_cards")
    existing_responses = _read_landed_responses(Database(spark, raw_folder))
    latest_run_id = existing_responses.select(F.max("run_id")).first()[0]
    if resume and latest_run_id is not None:
        run_id = latest_run_id
        calls = owed_lookups(cards, existing_responses, ENRICHMENT_FIELDS)
    else:
        run_id = (latest_run_id or 0) + 1
        calls = plan_lookups(cards, ENRICHMENT_FIELDS).withColumn(
            "attempts_made", F.lit(0)
        )

    calls = materialize(calls)
    batch_count = calls.count() // (CALLS_PER_BATCH * connections) + 1
    batched_calls = calls.withColumn(
        "landing", F.pmod(F.xxhash64("commander_name"), batch_count)
    )
    calls_table = Table(
        Location(spark, new_run_folder(spark, "calls")), partition_by=["landing"]
    )
    batched_calls = calls_table.replace(batched_calls.hint("rebalance", "landing"))

    target = Location(spark, str(raw_folder)) / "lookup_responses.parquet"
    for batch_id in range(batch_count):
        batch = batched_calls.filter(F.col("landing") == batch_id).drop("landing")
        responses = fetch_lookup_responses(
            batch, provider, run_id, connections, first_wait
        )
        responses.write.mode("append").parquet(target.uri)
        log.info("Run %d: landed part %d of %d", run_id, batch_id + 1, batch_count)
    return run_id


def _read_landed_responses(raw: Database) -> DataFrame:
    if "lookup_responses" in raw:
        return raw.read("lookup_responses")
    return raw.spark.createDataFrame([], SOURCE_SCHEMAS["lookup_responses"])
