"""Recommend an owner's next commander by cluster-based collaborative filtering.

Commanders are clustered by co-occurrence in owners' histories; `taste` holds the cluster id.
Each owner is assigned to the cluster most overrepresented in their history, and is recommended
what its other owners have built. The cost per history is its length times its number of clusters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.learning.suggestions import (
    EvaluatedSuggestions,
    suggestion_sort_keys,
    fill_and_evaluate,
)
from deckwright.operators.baskets import top_k_missing, build_baskets
from deckwright.operators.components import connected_components
from deckwright.operators.joins import salted_join, skew_join
from deckwright.operators.ranking import keep_first, number_rows
from deckwright.session import materialize

# Prevents a single co-occurrence of two rare commanders from scoring as a strong association.
_DAMPING = 0.1


def suggest_commanders(
    decks: DataFrame,
    min_commanders: int,
    limit: int,
    *,
    context: int = 3,
    passes: int = 3,
) -> EvaluatedSuggestions:
    """Suggest new commanders to owners with at least `min_commanders`, holding out their latest.

    A commander's score is the fraction of owners in the same cluster who have built it. Initial
    clusters come from pairing each history entry with the `context` entries on either side. Each
    of `passes` iterations then reassigns commanders by co-occurrence over full histories.
    """
    history = _hold_out_latest(decks, min_commanders)
    key_cols = ["owner_id", "commander_name"]
    holdout = history.filter("is_hidden").select(*key_cols).toDF("owner_id", "hidden")
    training = history.filter(~F.col("is_hidden"))

    commander_clusters = _initialize_clusters(
        materialize(_count_cooccurrences(training, context))
    )
    for _ in range(passes):
        commander_clusters = _refine_clusters(
            materialize(_with_clusters(training, commander_clusters))
        )
    owner_counts = (
        _with_clusters(training, commander_clusters)
        .groupBy("owner_id", "taste")
        .count()
    )
    owner_clusters = materialize(_select_preferred_clusters(owner_counts, "owner_id"))
    build_counts = (
        skew_join(training, owner_clusters, "owner_id")
        .groupBy("taste", "commander_name")
        .count()
    )
    cluster_sizes = owner_clusters.groupBy("taste").agg(F.count("*").alias("owners"))
    scores = skew_join(build_counts, cluster_sizes, "taste").select(
        "taste", "commander_name", (F.col("count") / F.col("owners")).alias("score")
    )
    test_baskets = build_baskets(
        training.filter("is_tested").select(*key_cols), "commander_name"
    )
    owners = materialize(
        skew_join(test_baskets, holdout.join(owner_clusters, "owner_id"), "owner_id")
    )
    suggestions = top_k_missing(
        owners, scores, "commander_name", suggestion_sort_keys("commander_name"), limit
    )
    item_counts = training.groupBy("commander_name").agg(F.count("*").alias("holders"))
    return fill_and_evaluate(
        suggestions, owners.drop("taste"), item_counts, *key_cols, limit
    )


def _hold_out_latest(decks: DataFrame, min_commanders: int) -> DataFrame:
    history = (
        decks.dropna(subset=["owner_id", "commander_name", "saved_at"])
        .groupBy("owner_id", "commander_name")
        .agg(F.max(F.struct("saved_at", "deck_id")).alias("last_built"))
    )
    owners = history.groupBy("owner_id").agg(
        (F.count("*") >= min_commanders).alias("is_tested"),
        F.max("last_built").alias("latest"),
    )
    is_holdout = F.col("is_tested") & (F.col("last_built") == F.col("latest"))
    return materialize(
        skew_join(history, owners, "owner_id").withColumn("is_hidden", is_holdout)
    )


def _count_cooccurrences(training: DataFrame, context: int) -> DataFrame:
    """Count commander pairs (`one`, `other`) at most `context` entries apart, in both orders."""
    ordered = number_rows(training, ["owner_id"], ["last_built"])
    earlier = ordered.select(
        "owner_id", "place", F.col("commander_name").alias("earlier")
    )
    prev_position = F.explode(
        F.sequence(F.col("place") - context, F.col("place") - 1)
    ).alias("place")
    pair = F.array("earlier", "commander_name")
    return (
        earlier.join(
            ordered.select("owner_id", prev_position, "commander_name"),
            ["owner_id", "place"],
        )
        .select(F.inline(F.arrays_zip(pair, F.reverse(pair))).alias("one", "other"))
        .groupBy("one", "other")
        .count()
    )


def _initialize_clusters(cooccurrences: DataFrame) -> DataFrame:
    """Link each commander to the co-occurring one with the highest damped Pearson residual.

    The connected components are the initial clusters, each identified by one of its commanders.
    """
    totals = cooccurrences.groupBy("one").agg(F.sum("count"))
    pair_stats = skew_join(cooccurrences, totals.toDF("one", "one_total"), "one")
    pair_stats = skew_join(pair_stats, totals.toDF("other", "other_total"), "other")
    expected = (
        F.col("one_total")
        / cooccurrences.select(F.sum("count")).scalar()
        * F.col("other_total")
    )
    residual = (F.col("count") - expected) / F.sqrt(expected + _DAMPING)
    pair_stats = pair_stats.withColumn("surprise", residual)
    edges = keep_first(pair_stats, ["one"], [F.desc("surprise"), "other"])
    return connected_components(edges.select("one", "other")).toDF(
        "commander_name", "taste"
    )


def _with_clusters(training: DataFrame, commander_clusters: DataFrame) -> DataFrame:
    """Add each commander's cluster as `taste`; unassigned commanders form singleton clusters."""
    return skew_join(training, commander_clusters, "commander_name", "left").select(
        "owner_id",
        "commander_name",
        F.coalesce("taste", "commander_name").alias("taste"),
    )


def _refine_clusters(entries: DataFrame) -> DataFrame:
    """Reassign each commander to the cluster most overrepresented in its owners' other commanders.

    Histories are pre-aggregated by cluster, so all pairs are counted without enumerating them.
    """
    owner_counts = entries.groupBy("owner_id", "taste").count()
    other_count = F.col("count") - (F.col("taste") == F.col("own")).cast("long")
    cooccurrences = (
        salted_join(
            entries.withColumnRenamed("taste", "own"), owner_counts, ["owner_id"]
        )
        .filter(other_count > 0)
        .groupBy("commander_name", "taste")
        .agg(F.sum(other_count).alias("count"))
    )
    return _select_preferred_clusters(cooccurrences, "commander_name")


def _select_preferred_clusters(cluster_counts: DataFrame, entity_col: str) -> DataFrame:
    """Return the cluster whose observed count most exceeds its expected count for each entity.

    `cluster_counts` has one row with a `count` per `entity_col` and `taste`.
    """
    counts = materialize(cluster_counts)
    with_totals = counts
    for key in (entity_col, "taste"):
        with_totals = skew_join(
            with_totals, counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}")), key
        )
    expected = (
        F.col(f"of_{entity_col}")
        / counts.select(F.sum("count")).scalar()
        * F.col("of_taste")
    )
    residuals = with_totals.select(
        entity_col, "taste", (F.col("count") - expected).alias("excess")
    )
    return keep_first(residuals, [entity_col], [F.desc("excess"), "taste"]).select(
        entity_col, "taste"
    )
