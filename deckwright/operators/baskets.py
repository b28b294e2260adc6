"""Store sets as arrays so that a table with one row per item needs only one compact shuffle.

A basket table has the sets' key columns plus `size` and `items`. A regular set is a single row
with a sorted array of its distinct items. An oversized set (more than `MAX_ITEMS` items) is never
collected: it keeps one row per item, distributed across all tasks, each with the full set's `size`.

Joining a basket table shuffles one row per set instead of one per item. After `explode_baskets`,
a set's items are still co-located, so regrouping them completes map-side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.operators.joins import (
    assign_salt_buckets,
    materialize_lookup,
    skew_join,
)
from deckwright.operators.ranking import SortOrder, number_rows, top_k
from deckwright.session import materialize, get_parallelism

MAX_ITEMS = 1024
ITEMS_PER_TASK = 1_000_000

_SHARDS_PER_TASK = 4
_CONTENT_COLUMNS = ("size", "items")


def build_baskets(
    df: DataFrame,
    item_col: str,
    max_items: int = MAX_ITEMS,
    counts: DataFrame | None = None,
    facts: DataFrame | None = None,
    how: str = "inner",
    by: str | None = None,
) -> DataFrame:
    """Build a basket table of `item_col`, keyed by all other columns, which must be non-null.

    `df` may contain duplicates. A row with a null `item_col` only records that its set exists.

    Rows are counted first, which is enough to show that almost every set fits in an array. Pass
    `counts` to reuse existing counts: a subset of the key columns with their `count` in any
    superset of `df`.

    `facts` is joined on all keys (`how` is `inner` or `left`) in the stage that builds the arrays,
    which avoids shuffling them for a later join. Similarly, sets with the same `by` key are built
    in one task, or several if there are too many, so they need no `repartition_by_keys` afterwards.
    """
    keys = [name for name in df.columns if name != item_col]
    items = F.sort_array(F.collect_set(item_col)).alias("items")

    def collect_baskets(regular_df: DataFrame) -> DataFrame:
        if by is None:
            baskets = regular_df.groupBy(*keys).agg(items)
        else:
            sizes = (
                counts if by in counts.columns else materialize(df.groupBy(by).count())
            )
            baskets = (
                repartition_by_size(regular_df, by, keys, sizes)
                .groupBy(*keys, "share")
                .agg(items)
            )
        baskets = baskets.select(
            *keys, F.size("items").cast("long").alias("size"), "items"
        )
        return baskets if facts is None else baskets.join(facts, keys, how)

    counts = df.groupBy(*keys).count() if counts is None else counts
    hot_keys = counts.filter(F.col("count") > max_items).drop("count")
    if hot_keys.count() == 0:
        return collect_baskets(df)

    hot_keys = materialize_lookup(hot_keys)
    hot_rows = materialize(
        skew_join(df, hot_keys, hot_keys.columns, "left_semi").distinct()
    )
    with_size = skew_join(
        hot_rows, hot_rows.groupBy(*keys).agg(F.count(item_col).alias("size")), keys
    )
    split_key = F.when(F.col("size") > max_items, F.col(item_col)).alias("_alone")
    hot_baskets = with_size.groupBy(*keys, "size", split_key).agg(items).drop("_alone")
    hot_baskets = hot_baskets.filter(is_complete_basket() | (F.size("items") == 1))
    if facts is not None:
        hot_baskets = skew_join(hot_baskets, facts, keys, how)
    return collect_baskets(
        skew_join(df, hot_keys, hot_keys.columns, "left_anti")
    ).unionByName(hot_baskets)


def repartition_by_size(
    df: DataFrame, by: str, salt_cols: Sequence[str], sizes: DataFrame
) -> DataFrame:
    """Repartition on `by`, with at most roughly `ITEMS_PER_TASK` items per partition.

    `sizes` has `by` and an item `count`, which is summed per key. Large keys are split using an
    added salt column, `share`; a key's rows with equal `salt_cols` get the same salt.
    """
    min_partitions = (
        sizes.select(F.sum("count")).first()[0] or 0
    ) // ITEMS_PER_TASK + 1
    salted = assign_salt_buckets(
        df, by, salt_cols, sizes, ITEMS_PER_TASK // _SHARDS_PER_TASK
    )
    return salted.repartition(
        max(min_partitions, get_parallelism(df.sparkSession)), by, "share"
    )


def explode_baskets(baskets: DataFrame, item_col: str) -> DataFrame:
    """Explode `baskets` to one row per set and distinct item, keeping all columns except `items`."""
    return baskets.withColumn(item_col, F.explode("items")).drop("items")


def is_complete_basket() -> Column:
    """Return a predicate that is true when a basket row contains its entire set."""
    return F.size("items") == F.col("size")


def content_hash(id_col: str) -> Column:
    """Return a 128-bit hash of a set's items, falling back to `id_col` for oversized sets."""
    fingerprint = F.concat_ws(
        "/", *(F.xxhash64(F.lit(seed), "items") for seed in (1, 2))
    )
    return F.when(is_complete_basket(), fingerprint).otherwise(
        F.col(id_col).cast("string")
    )


def key_columns(baskets: DataFrame) -> list[str]:
    """Return the columns that describe a set, excluding `size` and `items`."""
    return [name for name in baskets.columns if name not in _CONTENT_COLUMNS]


def extract_item(baskets: DataFrame, position: Column, output_col: str) -> DataFrame:
    """Move each set's item at `position` (zero-based, in ascending order) into `output_col`.

    `baskets` is scanned multiple times. Every position must be in bounds for its set.
    """
    keys = key_columns(baskets)
    extracted = baskets.filter(is_complete_basket()).withColumn(
        output_col, F.get("items", position.cast("int"))
    )
    oversized = baskets.filter(~is_complete_basket())
    if oversized.count():
        selected = number_rows(oversized, keys, ["items"]).filter(
            F.col("place") == position + 1
        )
        selected = selected.select(*keys, F.get("items", 0).alias(output_col))
        extracted = extracted.unionByName(skew_join(oversized, selected, keys))
    updates = {
        "size": F.col("size") - 1,
        "items": F.array_remove("items", F.col(output_col)),
    }
    return extracted.withColumns(updates).filter(
        is_complete_basket() | (F.size("items") == 1)
    )


def top_k_missing(
    baskets: DataFrame, candidates: DataFrame, item_col: str, order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` candidates missing from each set, with their rank in `place`.

    A set's candidates are the rows of `candidates` that match it on their common columns, sorted
    by `order`. `baskets` is scanned multiple times.

    The result for a set of n items lies within its first n + k candidates, so only those are
    checked, regardless of how many there are.
    """
    keys = key_columns(baskets)
    join_keys = [name for name in keys if name in candidates.columns]
    value_cols = [name for name in candidates.columns if name not in keys]
    max_array_size, max_set_size = baskets.select(
        F.zeroifnull(F.max(F.size("items"))), F.zeroifnull(F.max("size"))
    ).first()
    ranked = top_k(candidates, join_keys, order, max_set_size + k, "_rank")

    top_candidates = (
        ranked.filter(F.col("_rank") <= max_array_size + k)
        .groupBy(*join_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("_rank", *value_cols))).alias("_head")
        )
    )
    complete = baskets.filter(is_complete_basket())
    if join_keys:
        with_candidates = skew_join(complete, top_candidates, join_keys)
    else:
        with_candidates = complete.withColumn("_head", top_candidates.scalar())
    missing = _first_missing(with_candidates, item_col, k).select(
        *keys, "place", "_entry.*"
    )
    if max_set_size > max_array_size:
        oversized = baskets.filter(~is_complete_basket())
        missing = missing.unionByName(
            _first_missing_by_join(oversized, ranked, join_keys, item_col, k)
        )
    return missing.drop("_rank")


def _first_missing(with_candidates: DataFrame, item_col: str, k: int) -> DataFrame:
    candidate_items = F.slice("_head", 1, F.size("items") + k)[item_col]
    missing = F.slice(F.array_except("_reach", "items"), 1, k)
    entry = F.get("_head", F.array_position("_reach", F.col("_item")).cast("int") - 1)
    return (
        with_candidates.withColumn("_reach", candidate_items)
        .select("*", F.posexplode(missing).alias("_index", "_item"))
        .withColumns({"place": F.col("_index") + 1, "_entry": entry})
    )


def _first_missing_by_join(
    oversized: DataFrame, ranked: DataFrame, join_keys: list[str], item_col: str, k: int
) -> DataFrame:
    """Find oversized sets' top `k` missing items, joining only pages up to rank `size + k`."""
    keys = key_columns(oversized)
    pages = F.sequence(F.lit(0), F.floor((F.col("size") + k) / MAX_ITEMS))
    set_pages = (
        oversized.drop("items")
        .distinct()
        .select(*keys, F.explode(pages).alias("_page"))
    )
    paged = ranked.withColumn("_page", F.floor(F.col("_rank") / MAX_ITEMS))
    candidates = skew_join(set_pages, paged, [*join_keys, "_page"]).drop("_page")
    return top_k(
        candidates.join(
            explode_baskets(oversized, item_col), [*keys, item_col], "left_anti"
        ),
        keys,
        ["_rank"],
        k,
    )
