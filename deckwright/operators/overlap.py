"""Exact set overlap counts that avoid a quadratic self-join on frequent items.

Items are classified as rare or common. A rare item appears in a bounded number of sets and is
joined directly. Each set's common items are sorted by frequency, and each starts a suffix (`tail`):
that item and all more frequent ones. Sets with the same suffix are equivalent for a probe that
shares no rarer item with them, so a probe is compared once per suffix instead of once per set, and
only if the suffix is long enough to affect the result. The most frequent items sort last in every
set, so their suffixes are few and short even if all sets differ. Duplicate sets add no suffixes,
even if they make up a third of the input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.operators.baskets import top_k_missing, build_baskets
from deckwright.operators.joins import (
    flag_matches,
    materialize_lookup,
    salted_join,
    skew_join,
)
from deckwright.operators.ranking import add_running_totals, top_k
from deckwright.operators.reshape import union_by_name
from deckwright.session import materialize, get_parallelism

MAX_RARE_ITEM_FREQUENCY = 64

# Target number of (probe, set, rare item) matches aggregated per task.
MEETINGS_PER_TASK = 500_000

# Maps the shared item count and the set size to a positive score.
ScoreFunction = Callable[[Column, Column], Column]

_PAIR_KEYS = ["probe_id", "set_id"]


@dataclass(frozen=True)
class SetIndex:
    """Inverted index for set overlap queries.

    `postings` has `set_id`, `item`, `is_common`, `set_size` and the common item count `commons`.
    `members` has one row per common posting, with the suffix it starts (`tail`) and its `length`.
    `tails` has one row per suffix, with its set count (`members`), minimum set ID (`first_member`)
    and minimum set size (`smallest`).
    """

    postings: DataFrame
    members: DataFrame
    tails: DataFrame

    @classmethod
    def of(
        cls, memberships: DataFrame, rare_up_to: int = MAX_RARE_ITEM_FREQUENCY
    ) -> "SetIndex":
        """Build an index from distinct (`set_id`, `item`) rows."""
        common_items = (
            memberships.groupBy("item").count().filter(F.col("count") > rare_up_to)
        )
        with_counts = materialize(skew_join(memberships, common_items, "item", "left"))
        set_stats = with_counts.groupBy("set_id").agg(
            F.count("*").alias("set_size"), F.count("count").alias("commons")
        )
        postings = materialize(skew_join(with_counts, set_stats, "set_id"))
        postings = postings.withColumn("is_common", F.col("count").isNotNull())

        # Identify each suffix by the sum of its items' 90-bit hashes.
        item_hash = F.xxhash64("item").cast("decimal(19, 0)") * 10**8 + F.hash("item")
        amounts = {"length": F.lit(1), "tail": item_hash}
        members = add_running_totals(
            postings.filter("is_common"), ["set_id"], [F.desc("count"), "item"], amounts
        )
        suffixes = members.groupBy("item", "length", "tail").agg(
            F.count("*").alias("members"),
            F.min("set_id").alias("first_member"),
            F.min("set_size").alias("smallest"),
        )
        return cls(postings.drop("count"), members, materialize(suffixes))

    def as_probes(self) -> DataFrame:
        """Return the indexed sets as probes, including their `probe_size`."""
        postings = self.postings.select("set_id", "set_size", "item", "is_common")
        return postings.withColumnsRenamed(
            {"set_id": "probe_id", "set_size": "probe_size"}
        )

    def known_items(self, df: DataFrame) -> DataFrame:
        """Keep rows whose `item` is indexed and add `is_common`, for use as probes."""
        items = self.postings.select("item", "is_common").distinct()
        return skew_join(df, materialize_lookup(items), "item")

    def best_candidates(
        self, probes: DataFrame, excluded: DataFrame, k: int, score: ScoreFunction
    ) -> DataFrame:
        """Return top candidates per probe: `probe_id`, `set_id`, `set_size`, `shared`, `score`.

        The result includes the top `k` of any ranking by score that, for equal overlap, prefers
        the smaller set and then the smaller ID. `probes` has distinct rows of `probe_id`, `item`,
        `is_common` and any probe attributes that `score` uses; it is read several times.
        (`probe_id`, `set_id`) pairs in `excluded` are never returned.
        """
        size = F.col("set_size")
        common_count = F.col("commons")
        shared_rare = F.col("shared_rare")
        pairs = materialize(self._rare_overlaps(probes, excluded))

        # Rare items alone give a lower bound on each probe's k-th best score; prune anything below.
        lower_bounds = pairs.select("probe_id", score(shared_rare, size).alias("floor"))
        top_bounds = top_k(lower_bounds, ["probe_id"], [F.desc("floor")], k)
        thresholds = materialize_lookup(
            top_bounds.filter(F.col("place") == k).drop("place")
        )

        def prune(df: DataFrame, upper_bound: Column) -> DataFrame:
            with_threshold = skew_join(df, thresholds, "probe_id", "left")
            return with_threshold.filter(upper_bound >= F.zeroifnull("floor")).drop(
                "floor"
            )

        matches = self._with_shared(
            prune(pairs, score(shared_rare + common_count, size)), probes
        )
        min_size = F.col("smallest")
        eligible = materialize(
            prune(self._lengths_met(probes), score(F.col("length"), min_size))
        )
        if not eligible.isEmpty():
            suffix_overlaps = self._tail_overlaps(eligible, probes)
            suffixes = prune(suffix_overlaps, score(F.col("shared"), min_size))
            suffixes = materialize(
                suffixes.select(*_get_probe_columns(probes), "tail", "shared")
            )
            matches = union_by_name(
                [matches, self._smallest_members(suffixes, excluded, k)]
            )
        candidates = (
            matches.groupBy(*_get_probe_columns(probes), "set_id", "set_size")
            .agg(F.max("shared").alias("shared"))
            .select(
                *_PAIR_KEYS,
                "set_size",
                "shared",
                score(F.col("shared"), size).alias("score"),
            )
        )
        return prune(candidates, F.col("score"))

    def links(self, min_shared: int) -> DataFrame:
        """Return a compressed edge list of sets that share at least `min_shared` items.

        Each row connects `set_id` to `other_id` and represents `links` direct edges. The connected
        components match those of the full graph, and each set's `links` sum to its degree.
        """
        probes = self.as_probes()
        shared = F.col("shared")
        shared_rare = F.col("shared_rare")
        candidates = self._rare_overlaps(probes).filter(
            shared_rare + F.col("commons") >= min_shared
        )
        direct_edges = (
            self._with_shared(candidates, probes)
            .filter((shared >= min_shared) & (shared - shared_rare < min_shared))
            .select(*_PAIR_KEYS, F.lit(1))
        )
        # Only one suffix of a linked set starts with a shared item and shares exactly `min_shared`.
        eligible = self._lengths_met(probes).filter(F.col("length") >= min_shared)
        suffix_edges = (
            self._tail_overlaps(eligible, probes)
            .filter(shared == min_shared)
            .select("probe_id", "first_member", "members")
        )
        # Subtract the self-match counted above for each set with at least `min_shared` items.
        self_matched = self.postings.filter(F.col("set_size") >= min_shared)
        corrections = self_matched.select("set_id", "set_id", F.lit(-1)).distinct()
        return (
            direct_edges.union(suffix_edges)
            .union(corrections)
            .toDF("set_id", "other_id", "links")
        )

    def _rare_overlaps(
        self, probes: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return (probe, set) pairs that share rare items, with the count in `shared_rare`.

        Adaptive query execution cannot see the join's fan-out, so the output size is computed
        first and used to repartition before aggregating.
        """
        rare_probes, rare_postings = (
            df.filter(~F.col("is_common")) for df in (probes, self.postings)
        )
        probe_counts, set_counts = (
            df.groupBy("item").count() for df in (rare_probes, rare_postings)
        )
        per_item = probe_counts.join(
            set_counts.withColumnRenamed("count", "holders"), "item"
        )
        match_count = (
            per_item.select(F.sum(F.col("count") * F.col("holders"))).first()[0] or 0
        )

        attributes = [name for name in _get_probe_columns(probes) if name != "probe_id"]
        attributes += ["set_size", "commons"]
        matches = skew_join(
            rare_probes, rare_postings.drop("is_common"), "item"
        ).select(*_PAIR_KEYS, *attributes)
        # Union in excluded pairs as rows with null attributes to avoid a separate anti join.
        exclusions = [] if excluded is None else [excluded.select(*_PAIR_KEYS).dropna()]
        num_partitions = max(
            match_count // MEETINGS_PER_TASK + 1, get_parallelism(probes.sparkSession)
        )
        return (
            union_by_name([matches, *exclusions])
            .repartition(num_partitions, "probe_id")
            .groupBy(*_PAIR_KEYS)
            .agg(
                *(F.max(name).alias(name) for name in attributes),
                F.count("*").alias("shared_rare"),
                F.bool_and(F.col("set_size").isNotNull()).alias("is_allowed"),
            )
            .filter("is_allowed")
            .drop("is_allowed")
        )

    def _with_shared(self, pairs: DataFrame, probes: DataFrame) -> DataFrame:
        """Add the total overlap count `shared` to pairs from `_rare_overlaps`."""
        common_postings = self.postings.filter("is_common").select("set_id", "item")
        pair_items = skew_join(pairs, common_postings, "set_id", "left")
        return _count_shared_items(
            pair_items, probes, pairs.columns, F.col("shared_rare")
        )

    def _lengths_met(self, probes: DataFrame) -> DataFrame:
        """Return one row per common probe item and distinct `length` of the suffixes it starts."""
        lengths = self.tails.groupBy("item", "length").agg(
            F.min("smallest").alias("smallest")
        )
        return skew_join(probes.filter("is_common"), lengths, "item")

    def _tail_overlaps(self, eligible: DataFrame, probes: DataFrame) -> DataFrame:
        """Join `eligible` to suffixes on item and length, and count each pair's `shared` items."""
        pairs = salted_join(
            eligible.drop("is_common", "smallest"), self.tails, ["item", "length"]
        )
        pairs = pairs.drop("item")
        set_items = self.members.select("set_id", "item", "length").toDF(
            "first_member", "item", "at"
        )
        pair_items = skew_join(pairs, set_items, "first_member").filter(
            F.col("at") <= F.col("length")
        )
        return _count_shared_items(pair_items, probes, pairs.columns, F.lit(0))

    def _smallest_members(
        self, suffixes: DataFrame, excluded: DataFrame, k: int
    ) -> DataFrame:
        """Return the `k` smallest non-excluded sets for each probe and matched suffix.

        No other set that matches only through that suffix can outrank them.
        """
        join_keys = ["probe_id", "tail"]
        members = self.members.select("set_id", "set_size", "tail")
        exclusions = skew_join(excluded, members.drop("set_size"), "set_id")
        baskets = build_baskets(
            materialize(union_by_name([suffixes.select(*join_keys), exclusions])),
            "set_id",
        )
        probe_baskets = materialize(skew_join(baskets, suffixes, join_keys))
        return top_k_missing(
            probe_baskets, members, "set_id", ["set_size", "set_id"], k
        )


def _count_shared_items(
    pair_items: DataFrame, probes: DataFrame, keys: list[str], start: Column
) -> DataFrame:
    """Compute `shared` per `keys`: `start` plus the number of common items also in the probe."""
    flagged = flag_matches(
        pair_items, probes.filter("is_common"), ["probe_id", "item"], "is_held"
    )
    return flagged.groupBy(*keys).agg((start + F.count_if("is_held")).alias("shared"))


def _get_probe_columns(probes: DataFrame) -> list[str]:
    return [name for name in probes.columns if name not in ("item", "is_common")]
