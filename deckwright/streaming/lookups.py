"""Live tables that track an enrichment run from the stream of provider responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.ranking import keep_first
from deckwright.plans.cards import join_card_attributes
from deckwright.plans.responses import (
    filter_by_fields,
    explode_list_entries,
    get_latest_bodies,
    get_response_outcomes,
)
from deckwright.session import materialize
from deckwright.sources.list_types import get_list_fields
from deckwright.sources.provider import HTTP_OK, HTTP_RATE_LIMITED
from deckwright.streaming.live_table import (
    LiveTable,
    deduplicate_stream,
    get_latest_revisions,
)


class EnrichmentReadiness(LiveTable):
    """Number of `fields` fetched successfully and completion time, per run and commander."""

    _CALL = ("run_id", "commander_name", "field")

    def __init__(
        self, responses: DataFrame, fields: Sequence[str], folder: str | None = None
    ):
        attempts = get_response_outcomes(filter_by_fields(responses, fields))
        projected = attempts.select("response_id", *self._CALL, "requested_at", "good")
        super().__init__(deduplicate_stream(projected), folder)
        self._required = len(fields)

    def part(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(*self._CALL).agg(
            F.count("*").alias("responses"),
            F.min("requested_at").alias("started_at"),
            F.min(F.when(F.col("good"), F.col("requested_at"))).alias("answered_at"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._CALL).agg(
            F.sum("responses").alias("responses"),
            F.min("started_at").alias("started_at"),
            F.min("answered_at").alias("answered_at"),
        )

    def read(self) -> DataFrame:
        is_complete = F.count("answered_at") == self._required
        lookups = self.combined()
        return lookups.groupBy("run_id", "commander_name").agg(
            F.sum("responses").alias("responses"),
            F.count("answered_at").cast("int").alias("good_lookups"),
            is_complete.alias("is_complete"),
            F.min("started_at").alias("started_at"),
            F.when(is_complete, F.max("answered_at")).alias("completed_at"),
        )


class LookupFailures(LiveTable):
    """Counts of requests, retries and failures by type, per UTC hour."""

    _FAILURES = ("timeouts", "rate_limited", "http_errors", "bad_bodies")

    def __init__(self, responses: DataFrame, folder: str | None = None):
        attempts = get_response_outcomes(responses).drop(
            "run_id", "commander_name", "lookup"
        )
        super().__init__(deduplicate_stream(attempts), folder)

    def part(self, batch: DataFrame) -> DataFrame:
        status = F.col("http_status")
        return batch.groupBy(
            F.window("requested_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.count_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias("http_errors"),
            F.count_if((status == HTTP_OK) & ~F.col("good")).alias("bad_bodies"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        count_cols = ("requests", "retries", *self._FAILURES)
        return partials.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    def read(self) -> DataFrame:
        failures = sum(F.col(name) for name in self._FAILURES)
        return self.combined().withColumn("failure_rate", failures / F.col("requests"))


class BestRecommendations(LiveTable):
    """The top-ranked entry per commander and card, from each list's latest successful response.

    Streaming state holds each commander's latest response bodies. When one changes, a new revision
    is written for that commander only. It supersedes earlier revisions, so cards that are no longer
    listed drop out of the result.
    """

    def __init__(
        self,
        responses: DataFrame,
        list_types: DataFrame,
        cards: DataFrame,
        folder: str | None = None,
    ):
        self._fields = get_list_fields(list_types)
        self._list_types = list_types
        self._cards = cards
        super().__init__(get_latest_bodies(responses, self._fields), folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(
            batch.withColumn("revision", F.lit(batch_id).cast("long")), batch_id
        )

    def part(self, batch: DataFrame) -> DataFrame:
        batch = materialize(batch)
        revision_key = ["commander_name", "revision"]
        entries = (
            explode_list_entries(
                batch.unpivot(revision_key, self._fields, "field", "body"),
                *revision_key,
                "field",
            )
            .withColumnsRenamed({"name": "card_name", "synergy": "synergy_score"})
            .dropna(subset="card_name")
            .join(self._list_types, ["field", "header"])
        )
        order_by = [F.desc_nulls_last("synergy_score"), "priority", "list_idx"]
        best_entries = keep_first(
            entries, ["commander_name", "card_name"], order_by
        ).select(
            *revision_key,
            "card_name",
            "synergy_score",
            "num_decks",
            "potential_decks",
            "recommendation_type",
        )
        # Add a marker row with a null card so that an empty revision still supersedes earlier ones.
        return best_entries.unionByName(
            batch.select(*revision_key), allowMissingColumns=True
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return get_latest_revisions(partials, "commander_name")

    def read(self) -> DataFrame:
        best_entries = self.combined().dropna(subset="card_name").drop("revision")
        return join_card_attributes(best_entries, self._cards, "rarity")
