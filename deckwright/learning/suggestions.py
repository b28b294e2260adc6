"""Backfill recommendations with popular items and evaluate them against held-out items."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.operators.baskets import top_k_missing
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import top_k
from deckwright.session import materialize


@dataclass(frozen=True)
class EvaluatedSuggestions:
    """Suggestions with holdout hit counts for the model and the popularity baseline."""

    rows: DataFrame
    users: int
    hits: int
    baseline_hits: int

    def summary(self) -> str:
        rate, baseline = (
            hits / max(self.users, 1) for hits in (self.hits, self.baseline_hits)
        )
        return f"hit rate {rate:.3f} over {self.users} cases; most popular items {baseline:.3f}"


def suggestion_sort_keys(item_col: str) -> list[Column]:
    """Return the sort keys for suggestions: `score` descending, then `item_col` ascending."""
    return [F.desc("score"), F.asc(item_col)]


def fill_and_evaluate(
    suggestions: DataFrame,
    users: DataFrame,
    item_counts: DataFrame,
    user_col: str,
    item_col: str,
    limit: int,
) -> EvaluatedSuggestions:
    """Return the top `limit` items per user: `user_col`, `place`, `item_col`, `score`, `is_hit`.

    `users` is the basket table of training items, with the held-out item in `hidden`. `suggestions`
    has `user_col`, `hidden`, `place`, `item_col` and a positive `score`, for at most `limit` items
    per user. Other items a user lacks get a negative score and rank below these, ordered by
    `holders` in `item_counts`. That popularity ranking alone is the baseline.
    """
    columns = (user_col, "hidden", "place", item_col, "score")
    sort_keys = suggestion_sort_keys(item_col)
    suggestions = materialize(suggestions.select(*columns))
    popularity = item_counts.select(item_col, (-1 / F.col("holders")).alias("score"))
    baseline = materialize(top_k_missing(users, popularity, item_col, sort_keys, limit))

    users_at_limit = materialize_lookup(
        suggestions.filter(F.col("place") == limit).select(user_col)
    )
    candidates = (
        skew_join(
            suggestions.unionByName(baseline), users_at_limit, user_col, "left_anti"
        )
        .groupBy(user_col, "hidden", item_col)
        .agg(F.max("score").alias("score"))
    )
    backfill = materialize(
        top_k(candidates, [user_col], sort_keys, limit).filter(F.col("score") < 0)
    )

    is_hit = F.col(item_col) == F.col("hidden")
    rows = suggestions.unionByName(backfill).withColumn("is_hit", is_hit).drop("hidden")
    hits = rows.filter("is_hit").count()
    baseline_hits = baseline.filter(is_hit).count()
    return EvaluatedSuggestions(
        rows, users.select(user_col).distinct().count(), hits, baseline_hits
    )
