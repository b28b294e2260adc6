"""Level-wise frequent itemset mining within groups, using bitmaps.

Implements Eclat (Zaki, 2000) with joins. Each group's sets are partitioned into blocks of up to
1,024, and an itemset has one bitmap per block marking the sets that contain it. Two frequent
itemsets with a common prefix are combined into a longer one by bitwise AND. Blocks are independent,
so a large group can use as many tasks as it has blocks. A heavily duplicated set occupies a single
bit, in a block where every bit has that duplicate count as its `weight`. Groups and items stay
encoded as integers until the final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.functions.numbers import WORD_BITS, bit_mask
from deckwright.operators.baskets import content_hash, build_baskets, explode_baskets
from deckwright.operators.codes import Codes
from deckwright.operators.joins import (
    assign_salt_buckets,
    materialize_lookup,
    skew_join,
)
from deckwright.operators.reshape import union_by_name
from deckwright.session import materialize, get_parallelism

_WORDS_PER_BLOCK = 16
_SETS_PER_BLOCK = _WORDS_PER_BLOCK * WORD_BITS

_ITEMSET_KEYS = ("group", "prefix", "item")
_SHARD_KEYS = ("group", "weight", "share")
_BLOCK_KEYS = (*_SHARD_KEYS, "block")

# A bitmap's block keys, the group's total set count, and the number of those sets in other blocks.
_CONTEXT_COLUMNS = (*_BLOCK_KEYS, "sets", "elsewhere")


def frequent_itemsets(
    memberships: DataFrame, min_sets: int, min_support: float, max_size: int
) -> DataFrame:
    """Find each group's itemsets of up to `max_size` items with relative support >= `min_support`.

    `memberships` has `set_id`, `group` and `item`, and may contain duplicates. Groups with fewer
    than `min_sets` sets are excluded. The result has `group`, `items` (a sorted array), `holding`
    (the number of sets containing the itemset) and `sets` (the number of sets in the group).
    """

    def meets_min_support(support_count: Column) -> Column:
        return support_count / F.col("sets") >= min_support

    counts = materialize(memberships.groupBy("set_id", "group").count())
    group_codes = Codes.of(counts, "group")
    item_codes = Codes.of(memberships, "item")
    baskets = build_baskets(
        group_codes.encode(item_codes.encode(memberships)),
        "item",
        counts=group_codes.encode(counts),
    )

    support_count = F.col("holding")
    sets_outside_block = F.col("elsewhere")
    popcount = F.aggregate("bits", F.lit(0), lambda acc, word: acc + F.bit_count(word))
    candidates = _build_item_bitmaps(materialize(baskets), min_sets)
    levels = []
    for size in range(1, max_size + 1):
        # Prune bitmaps that cannot reach minimum support even if every set in other blocks matches.
        bitmaps = candidates.withColumn("holding", F.col("weight") * popcount)
        bitmaps = bitmaps.filter(meets_min_support(support_count + sets_outside_block))
        if size == max_size:
            last_level = _aggregate_support(bitmaps).filter(
                meets_min_support(support_count)
            )
            levels.append(last_level if levels else materialize(last_level))
            break
        # Most groups fit in one block, so their support is already final; only the rest need summing.
        bitmaps = materialize(bitmaps)
        single_block = bitmaps.filter(sets_outside_block == 0)
        multi_block = bitmaps.filter(sets_outside_block > 0)
        aggregated = materialize(
            _aggregate_support(multi_block).filter(meets_min_support(support_count))
        )
        levels.append(single_block.select(*aggregated.columns).union(aggregated))
        frequent_multi_block = skew_join(
            multi_block, aggregated.select(*_ITEMSET_KEYS), _ITEMSET_KEYS, "left_semi"
        )
        candidates = _generate_candidates(single_block.union(frequent_multi_block))
    return _decode_itemsets(union_by_name(levels), levels[0], group_codes, item_codes)


def _build_item_bitmaps(baskets: DataFrame, min_sets: int) -> DataFrame:
    """Build each item's bitmaps. One join both co-locates a block's sets and assigns their bits."""
    weighted = _collapse_duplicate_sets(baskets)
    sets = materialize(weighted.select("group", "weight", "set_id").distinct())
    group_sizes = sets.groupBy("group").agg(
        F.count("*").alias("count"), F.sum("weight").alias("sets")
    )
    group_sizes = materialize(group_sizes.filter(F.col("sets") >= min_sets))

    def assign_shards(df: DataFrame) -> DataFrame:
        return assign_salt_buckets(
            df, "group", ["set_id"], group_sizes, _SETS_PER_BLOCK
        )

    shards = (
        assign_shards(skew_join(sets, group_sizes, "group"))
        .groupBy(*_SHARD_KEYS, "sets")
        .agg(F.sort_array(F.collect_list("set_id")).alias("peers"))
    )
    index = F.col("index")
    block = F.col("block")
    width = F.col("width")
    indexed = (
        skew_join(assign_shards(weighted), shards.hint("merge"), _SHARD_KEYS)
        .withColumn("index", F.array_position("peers", F.col("set_id")) - 1)
        .withColumn("block", F.floor(index / _SETS_PER_BLOCK))
        .withColumn(
            "width",
            F.least(F.lit(_SETS_PER_BLOCK), F.size("peers") - block * _SETS_PER_BLOCK),
        )
        .withColumn("elsewhere", F.col("sets") - F.col("weight") * width)
        .withColumns(
            {
                "word": F.floor(index % _SETS_PER_BLOCK / WORD_BITS),
                "bit": bit_mask(index),
            }
        )
    )
    word_masks = (
        F.when(F.col("word") == i, F.col("bit")) for i in range(_WORDS_PER_BLOCK)
    )
    words = F.array(*(F.bit_or(mask.otherwise(0)) for mask in word_masks))
    return (
        explode_baskets(indexed, "item")
        .groupBy(*_CONTEXT_COLUMNS, "width", "item")
        .agg(F.slice(words, 1, F.ceil(width / WORD_BITS).cast("int")).alias("bits"))
        .select(
            *_CONTEXT_COLUMNS,
            F.slice(F.array("item"), 1, 0).alias("prefix"),
            "item",
            "bits",
        )
    )


def _collapse_duplicate_sets(baskets: DataFrame) -> DataFrame:
    """Collapse sets with over `WORD_BITS` copies into one weighted set; others get `weight` 1."""
    hashed = baskets.withColumn("content", content_hash("set_id"))
    duplicates = (
        hashed.select("group", "set_id", "content")
        .distinct()
        .groupBy("group", "content")
        .agg(F.count("*").alias("weight"), F.min("set_id").alias("original"))
        .filter(F.col("weight") > WORD_BITS)
    )
    return (
        skew_join(hashed, materialize_lookup(duplicates), ["group", "content"], "left")
        .filter(F.coalesce("original", "set_id") == F.col("set_id"))
        .select(
            "group", "set_id", F.coalesce("weight", F.lit(1)).alias("weight"), "items"
        )
    )


def _aggregate_support(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_ITEMSET_KEYS, "sets").agg(
        F.sum("holding").alias("holding")
    )


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Self-join `frequent` on block and prefix to generate candidates that are one item longer."""
    join_keys = [*_BLOCK_KEYS, "prefix"]
    left = frequent.repartition(get_parallelism(frequent.sparkSession), *join_keys)
    right = left.select(
        *join_keys, F.col("item").alias("next"), F.col("bits").alias("next_bits")
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(F.col("item") < F.col("next"))
        .select(
            *_CONTEXT_COLUMNS,
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.col("next").alias("item"),
            F.zip_with("bits", "next_bits", lambda x, y: x.bitwiseAND(y)).alias("bits"),
        )
    )


def _decode_itemsets(
    itemsets: DataFrame, singletons: DataFrame, group_codes: Codes, item_codes: Codes
) -> DataFrame:
    """Decode all itemsets in one join, using a lookup map of each group's few frequent items."""
    decoded_items = item_codes.decode(
        singletons.select("group", "item", F.col("item").alias("code"))
    )
    lookups = decoded_items.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("code", "item"))).alias("legend")
    )
    lookups = group_codes.decode(lookups.withColumn("code", F.col("group")))
    values = F.transform(
        F.array_append("prefix", F.col("item")), lambda code: F.col("legend")[code]
    )
    return skew_join(
        itemsets.withColumnRenamed("group", "code"), lookups, "code"
    ).select("group", F.sort_array(values).alias("items"), "holding", "sets")
