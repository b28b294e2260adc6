"""Deck statistics, updated incrementally as decks are submitted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.dates import week_start, to_utc_date
from deckwright.operators.baskets import explode_baskets
from deckwright.operators.joins import (
    repartition_by_keys,
    materialize_lookup,
    skew_join,
)
from deckwright.operators.ranking import top_k
from deckwright.operators.reshape import union_by_name
from deckwright.plans.decks import get_card_lines, build_deck_baskets
from deckwright.session import materialize
from deckwright.sources.tables import Table
from deckwright.streaming.live_table import (
    LiveTable,
    append_and_compact,
    deduplicate_stream,
    has_batch,
    get_latest_revisions,
)

# The deck state table is partitioned by shard. Each range of consecutive IDs maps to one shard,
# because decks that arrive together tend to have nearby IDs.
NUM_SHARDS = 4096
DECK_IDS_PER_RANGE = 4096


class DeckInclusion(LiveTable):
    """Inclusion rates per commander and card, computed from the deck header and line streams.

    Streaming state would need a row for every line ever seen, so deck state is kept in a separate
    table. Each micro-batch updates the affected decks, retracts their previous contribution to the
    counts and adds their new one.
    """

    def __init__(
        self, decks: DataFrame, deck_cards: DataFrame, folder: str | None = None
    ):
        headers = decks.select("deck_id", "commander_name").dropna()
        super().__init__(union_by_name([headers, get_card_lines(deck_cards)]), folder)
        self._decks = Table(self.folder / "decks", partition_by=["shard"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Deck state is committed last so that a replay sees the state from before the batch.
        if has_batch(self._decks, batch_id):
            return
        retractions = []
        if self._decks.exists():
            revisions = materialize(
                self.stored_decks(batch.select("deck_id").distinct())
            )
            old_state = materialize(get_latest_revisions(revisions, "deck_id"))
            cards = F.explode_outer("items").alias("card_name")
            batch = batch.unionByName(
                old_state.select("deck_id", "commander_name", cards)
            )
            retractions.append(old_state.withColumn("weight", F.lit(-1)))

        deck_commanders = batch.select("deck_id", "commander_name").dropna().distinct()
        baskets = build_deck_baskets(batch, deck_commanders, "left")
        new_state = materialize(
            baskets.withColumn("revision", F.lit(batch_id).cast("long"))
        )
        super().apply(
            union_by_name([*retractions, new_state.withColumn("weight", F.lit(1))]),
            batch_id,
        )
        sharded = new_state.withColumn("shard", _shard_id()).hint("rebalance", "shard")
        append_and_compact(self._decks, sharded, batch_id, self._fold_decks)

    def part(self, batch: DataFrame) -> DataFrame:
        valid_decks = batch.filter(
            F.col("commander_name").isNotNull() & (F.col("size") > 0)
        )
        deck_cards = explode_baskets(
            repartition_by_keys(valid_decks, "commander_name"), "card_name"
        )
        # Rows with a null card_name count the deck itself towards its commander's total.
        decks = valid_decks.select("commander_name", "deck_id", "weight").distinct()
        return self.combine(
            union_by_name([deck_cards, decks]).withColumnRenamed("weight", "num_decks")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        group_keys = ("commander_name", "card_name")
        counts = partials.groupBy(*group_keys).agg(
            F.sum("num_decks").alias("num_decks")
        )
        return counts.filter(F.col("num_decks") != 0)

    def read(self) -> DataFrame:
        counts = self.combined()
        is_total = F.col("card_name").isNull()
        totals = counts.filter(is_total).select(
            "commander_name", F.col("num_decks").alias("potential_decks")
        )
        return skew_join(
            counts.filter(~is_total), totals, "commander_name", "left"
        ).withColumn("inclusion_rate", F.col("num_decks") / F.col("potential_decks"))

    def stored_decks(self, deck_ids: DataFrame) -> DataFrame:
        """Return all stored revisions of the given decks, pruning partitions by shard."""
        id_lookup = materialize_lookup(deck_ids)
        shards = id_lookup.select(F.collect_set(_shard_id())).scalar()
        revisions = self._decks.read().filter(F.array_contains(shards, F.col("shard")))
        return skew_join(revisions, id_lookup, "deck_id", "left_semi")

    @staticmethod
    def _fold_decks(revisions: DataFrame) -> DataFrame:
        return get_latest_revisions(revisions, "deck_id").hint("rebalance", "shard")


def _shard_id() -> Column:
    return F.pmod(
        F.floor(F.col("deck_id") / DECK_IDS_PER_RANGE), F.lit(NUM_SHARDS)
    ).cast("int")


class TrendingCommanders(LiveTable):
    """Top commanders by deck count over sliding windows of `weeks` weeks, starting each Monday."""

    def __init__(
        self, decks: DataFrame, weeks: int, limit: int, folder: str | None = None
    ):
        week = week_start(to_utc_date(F.col("saved_at"))).alias("week")
        deck_weeks = decks.select("deck_id", "commander_name", week).dropna()
        super().__init__(deduplicate_stream(deck_weeks), folder)
        self._weeks, self._limit = weeks, limit

    def part(self, batch: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.date_sub("week", 7 * offset) for offset in range(self._weeks))
        )
        windowed = batch.withColumn("span_start", F.explode(window_starts))
        return windowed.groupBy("span_start", "commander_name").agg(
            F.count("*").alias("num_decks")
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        group_keys = ("span_start", "commander_name")
        return partials.groupBy(*group_keys).agg(F.sum("num_decks").alias("num_decks"))

    def read(self) -> DataFrame:
        counts = self.combined()
        totals = counts.groupBy("span_start").agg(
            F.sum("num_decks").alias("span_decks")
        )
        return (
            top_k(
                counts,
                ["span_start"],
                [F.desc("num_decks"), "commander_name"],
                self._limit,
            )
            .select("span_start", "place", "commander_name", "num_decks")
            .join(totals, "span_start")
        )
