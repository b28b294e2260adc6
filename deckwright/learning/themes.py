"""Classify decks by theme using multinomial naive Bayes over their cards and commander.

The model is a table of counts joined to the decks, so the number of distinct cards is not limited
by a single machine's memory. Decks with the same commander share most of their cards, so they are
scored together in bounded-size blocks that each fetch a card's counts once.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.operators.baskets import (
    is_complete_basket,
    build_baskets,
    explode_baskets,
)
from deckwright.operators.joins import (
    assign_salt_buckets,
    materialize_lookup,
    skew_join,
)
from deckwright.operators.ranking import keep_first, number_rows
from deckwright.plans.decks import get_card_lines, deduplicate_deck_headers
from deckwright.session import materialize

# Additive smoothing: the pseudocount added to every (feature, theme) count.
SMOOTHING = 0.5

FEATURES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class ThemePredictions:
    """Predictions for decks outside the training set, with accuracy counts for the tagged ones."""

    rows: DataFrame
    tagged: int
    correct: int

    def summary(self) -> str:
        return f"accuracy {self.correct / max(self.tagged, 1):.3f} on {self.tagged} tagged decks"


def predict_themes(
    decks: DataFrame, deck_cards: DataFrame, cutoff: datetime
) -> ThemePredictions:
    """Train on the tagged decks saved before `cutoff`, and predict a theme for every other deck."""
    label = F.when(F.col("saved_at") < F.lit(cutoff), F.col("theme"))
    headers = deduplicate_deck_headers(decks, "commander_name", "theme", "saved_at")
    headers = materialize(headers.withColumn("label", label))
    is_training = F.col("label").isNotNull()
    features = _build_features(headers, deck_cards)
    priors = (
        headers.filter(is_training).groupBy("label").agg(F.count("*").alias("decks"))
    )

    predicted_labels = _predict_labels(
        features.filter(is_training), priors, features.filter(~is_training)
    )
    majority_label = (
        priors.orderBy(F.desc("decks"), "label").limit(1).select("label").scalar()
    )
    predicted_theme = F.coalesce("label", majority_label).alias("predicted_theme")
    predictions = materialize(
        headers.filter(~is_training)
        .select("deck_id", F.col("theme").alias("given_theme"))
        .join(predicted_labels, "deck_id", "left")
        .select("deck_id", "given_theme", predicted_theme)
    )
    is_correct = F.col("given_theme") == F.col("predicted_theme")
    num_tagged, num_correct = predictions.select(
        F.count("given_theme"), F.count_if(is_correct)
    ).first()
    return ThemePredictions(predictions, num_tagged, num_correct)


def _build_features(headers: DataFrame, deck_cards: DataFrame) -> DataFrame:
    """Build baskets of each deck's hashed cards and commander, with `label` and `leader`."""
    commanders = headers.dropna(subset="commander_name")
    card_features, commander_features = (
        df.select("deck_id", F.xxhash64(F.lit(name), name).alias("feature"))
        for df, name in (
            (get_card_lines(deck_cards), "card_name"),
            (commanders, "commander_name"),
        )
    )
    attributes = headers.select(
        "deck_id", "label", F.xxhash64("commander_name").alias("leader")
    )
    return materialize(
        build_baskets(
            card_features.union(commander_features), "feature", facts=attributes
        )
    )


def _predict_labels(
    training: DataFrame, priors: DataFrame, unlabeled: DataFrame
) -> DataFrame:
    """Return the most likely `label` per deck among the themes seen with any of its features.

    A feature's log-likelihood is the unseen-feature baseline plus a `bonus`. The baseline is
    constant per theme, so only the observed (feature, theme) pairs need to be joined.
    """
    feature_counts = materialize(
        explode_baskets(training, "feature").groupBy("feature", "label").count()
    )
    vocab_size = feature_counts.select(F.count_distinct("feature")).scalar()
    themes = (
        feature_counts.groupBy("label")
        .agg(F.sum("count").alias("total"))
        .withColumn(
            "unseen", F.log(SMOOTHING / (F.col("total") + SMOOTHING * vocab_size))
        )
        .join(priors.select("label", F.log("decks").alias("prior")), "label")
    )
    themes = materialize_lookup(number_rows(themes, [], ["label"], "theme"))
    bonus = F.log1p(F.col("count") / SMOOTHING).alias("bonus")
    model = skew_join(feature_counts, themes, "label").select(
        "feature", "theme", "prior", "unseen", bonus
    )
    predictions = _predict_in_blocks(unlabeled.filter(is_complete_basket()), model)
    oversized = unlabeled.filter(~is_complete_basket())
    if not oversized.isEmpty():
        predictions = predictions.union(_predict_with_joins(oversized, model))
    return skew_join(predictions, themes, "theme").select("deck_id", "label")


def _predict_in_blocks(decks: DataFrame, model: DataFrame) -> DataFrame:
    """Return the best `theme` per `deck_id` without exploding decks by feature or theme."""
    counts = materialize(decks.groupBy("leader").agg(F.sum("size").alias("count")))
    num_blocks = (
        counts.select(F.sum("count")).first()[0] or 0
    ) // FEATURES_PER_BLOCK + 1
    block_id = F.pmod(F.xxhash64("leader", "share"), F.lit(num_blocks)).alias("block")
    decks = assign_salt_buckets(
        decks, "leader", ["deck_id"], counts, FEATURES_PER_BLOCK
    )
    decks = decks.select(block_id, "deck_id", "items").groupBy(F.col("block"))

    def get_distinct_features(block: pa.Table) -> pa.Table:
        features = block["items"].combine_chunks().flatten().unique()
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(features)), "feature": features}
        )

    block_features = decks.applyInArrow(
        get_distinct_features, "block long, feature long"
    )
    weights = model.groupBy("feature").agg(
        F.collect_list(F.struct("theme", "prior", "unseen", "bonus")).alias("weights")
    )
    block_weights = skew_join(block_features, weights, "feature").groupBy("block")
    return decks.cogroup(block_weights).applyInArrow(
        _predict_block, "deck_id long, theme long"
    )


def _predict_block(decks: pa.Table, model: pa.Table) -> pa.Table:
    items = decks["items"].combine_chunks()
    weights = model["weights"].combine_chunks()
    feature_indices = pc.index_in(items.flatten(), model["feature"].combine_chunks())
    deck_indices = (
        items.value_parent_indices().filter(feature_indices.is_valid()).to_numpy()
    )
    feature_indices = feature_indices.drop_null().to_numpy().astype(np.intp)
    known_counts = np.bincount(deck_indices, minlength=len(decks))

    parent_indices = weights.value_parent_indices().to_numpy()
    themes, prior, unseen, bonus = (
        field.to_numpy() for field in weights.flatten().flatten()
    )
    best_themes = np.zeros(len(decks), np.int64)
    best_scores = np.full(len(decks), -np.inf, np.float32)
    for theme, index in zip(*np.unique(themes, return_index=True)):
        feature_bonuses = np.bincount(
            parent_indices, bonus * (themes == theme), len(model)
        )
        deck_bonuses = np.bincount(
            deck_indices, feature_bonuses[feature_indices], len(decks)
        )
        score = (prior[index] + known_counts * unseen[index] + deck_bonuses).astype(
            np.float32
        )
        is_better = (deck_bonuses > 0) & (score > best_scores)
        best_themes[is_better], best_scores[is_better] = theme, score[is_better]
    return pa.table({"deck_id": decks["deck_id"], "theme": best_themes}).filter(
        best_themes > 0
    )


def _predict_with_joins(decks: DataFrame, model: DataFrame) -> DataFrame:
    """Predict like `_predict_in_blocks`, using joins for decks too large for a single block."""
    deck_features = explode_baskets(decks, "feature").select("deck_id", "feature")
    known_counts = (
        skew_join(deck_features, model, "feature", "left_semi")
        .groupBy("deck_id")
        .count()
    )
    score = F.col("prior") + F.col("count") * F.col("unseen") + F.col("bonus")
    scored = (
        skew_join(deck_features, model, "feature")
        .groupBy("deck_id", "theme", "prior", "unseen")
        .agg(F.sum("bonus").alias("bonus"))
        .join(known_counts, "deck_id")
        .withColumn("score", score.cast("float"))
    )
    return keep_first(scored, ["deck_id"], [F.desc("score"), "theme"]).select(
        "deck_id", "theme"
    )
