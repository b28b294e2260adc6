"""Predict a new card's synergy with a commander from its text and existing cards' scores.

Each word is scored per commander from the synergy of existing cards that contain it. A linear
regression predicts synergy from a card's highest word score and the commander's mean score.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.cards import words
from deckwright.operators.joins import skew_join
from deckwright.plans.cards import deduplicate_cards_by_name
from deckwright.plans.marts import get_best_scores, drop_null_card_names
from deckwright.plans.staging import NEW_CARD
from deckwright.session import materialize

_COMMANDER = "commander_oracle_id"
_PAIR = [_COMMANDER, "card_name"]
_FEATURES = ("usual_score", "has_history", "best_word", "has_words")
_REGULARIZATION = 1e-3


@dataclass(frozen=True)
class SynergyPredictions:
    """Predictions for all new cards, with evaluation metrics for those with a known score."""

    rows: DataFrame
    scored: int
    mean_absolute_error: float | None
    correlation: float | None

    def summary(self) -> str:
        return (
            f"mean absolute error {self.mean_absolute_error} and correlation {self.correlation} "
            f"on {self.scored} new cards"
        )


def predict_new_cards(
    recommendations: DataFrame, cards: DataFrame
) -> SynergyPredictions:
    """Predict synergy for each commander's new cards, training only on cards not new to any."""
    new_pairs = (
        drop_null_card_names(recommendations)
        .filter(F.col("recommendation_type") == NEW_CARD)
        .groupBy(*_PAIR)
        .agg(F.max("synergy_score").alias("actual_synergy"))
    )
    new_names = new_pairs.select("card_name").distinct()
    training_pairs = skew_join(
        get_best_scores(recommendations, _COMMANDER),
        new_names,
        "card_name",
        "left_anti",
    )
    pairs = training_pairs.toDF(*_PAIR, "label").unionByName(
        new_pairs, allowMissingColumns=True
    )
    examples = materialize(_with_features(materialize(pairs), cards))

    is_new = F.col("label").isNull()
    clamped_prediction = F.greatest(
        F.least(_fit_regression(examples.filter(~is_new)), F.lit(1.0)), F.lit(-1.0)
    )
    predictions = examples.filter(is_new).select(
        *new_pairs.columns, clamped_prediction.alias("predicted_synergy")
    )
    actual = F.col("actual_synergy")
    predicted = F.col("predicted_synergy")
    metrics = predictions.dropna().select(
        F.count("*"),
        F.round(F.avg(F.abs(actual - predicted)), 4),
        F.round(
            F.try_divide(
                F.covar_samp(actual, predicted), F.stddev(actual) * F.stddev(predicted)
            ),
            4,
        ),
    )
    return SynergyPredictions(predictions, *metrics.first())


def _with_features(pairs: DataFrame, cards: DataFrame) -> DataFrame:
    """Add `_FEATURES`, excluding each pair's own `label` to avoid leakage (new cards have none)."""
    label = F.col("label")
    label_or_zero = F.zeroifnull("label")
    commander_stats = pairs.groupBy(_COMMANDER).agg(
        F.sum(label).alias("sum"), F.count(label).alias("cards")
    )
    other_card_count = F.col("cards") - label.isNotNull().cast("int")
    with_baseline = skew_join(pairs, commander_stats, _COMMANDER).select(
        *pairs.columns,
        other_card_count.alias("others"),
        F.try_divide(F.col("sum") - label_or_zero, other_card_count).alias(
            "usual_score"
        ),
    )
    card_words = deduplicate_cards_by_name(cards, "oracle_text").select(
        "card_name", words(F.col("oracle_text")).alias("words")
    )
    with_words = materialize(skew_join(with_baseline, card_words, "card_name", "left"))
    word_occurrences = with_words.withColumn("word", F.explode("words")).drop("words")

    word_stats = materialize(
        word_occurrences.groupBy(_COMMANDER, "word").agg(
            F.sum(label_or_zero).alias("earned"), F.count(label).alias("uses")
        )
    )
    frequencies = (
        word_stats.groupBy("word")
        .agg(F.sum("uses").alias("all_uses"))
        .withColumn(
            "frequency", F.try_divide("all_uses", pairs.select(F.count(label)).scalar())
        )
    )
    # The word's synergy averaged over the commander's cards, minus what its frequency predicts.
    expected = F.col("usual_score") * F.col("frequency")
    excess = F.try_divide(F.col("earned") - label_or_zero, "others") - expected
    best_word_scores = (
        skew_join(
            word_occurrences,
            skew_join(word_stats, frequencies, "word"),
            [_COMMANDER, "word"],
        )
        .groupBy(*_PAIR)
        .agg(F.max(excess).alias("best_word"))
    )
    flags = {"has_history": "usual_score", "has_words": "best_word"}
    return (
        with_words.drop("words")
        .join(best_word_scores, _PAIR, "left")
        .withColumns(
            {
                flag: F.col(name).isNotNull().cast("double")
                for flag, name in flags.items()
            }
        )
        .fillna(0.0, list(flags.values()))
    )


def _fit_regression(training: DataFrame) -> Column:
    """Fit the regression and return it as an expression over `_FEATURES`, or 0 for empty input."""
    if training.isEmpty():
        return F.lit(0.0)
    regression = LinearRegression(solver="normal", regParam=_REGULARIZATION)
    model = regression.fit(
        training.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
