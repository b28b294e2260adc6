"""Co-locate the texts of candidate pairs without shuffling a copy of each text for every pair.

Texts are keyed by `node`: any struct that identifies a text and has its length in a `bytes` field.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.session import materialize

# Approximate text size per block in the worst case, where no two pairs share a text.
BLOCK_BYTES = 8 << 20


def get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize one row of `node` and `text` for each distinct `node` in `nodes`."""
    node_keys = materialize_lookup(nodes.select("node").distinct())
    return materialize(
        skew_join(texts, node_keys, "node", "left_semi").dropDuplicates(["node"])
    )


def map_pair_blocks(
    pairs: DataFrame,
    texts: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `compare` to blocks of pairs and their texts. Each pair is in exactly one block.

    `pairs` must be materialized and have `node`, `partner` and `family` columns. Pairs with the
    same `family` are expected to share texts and are co-located as far as the block size allows.
    A block has one row per text, with columns `node`, `text` and `pairs`, which lists the
    `partner` and any additional columns of that node's pairs.
    """
    total_bytes = F.sum(F.col("node.bytes").cast("long") + F.col("partner.bytes"))
    blocks_needed = F.floor(F.zeroifnull(total_bytes) / block_bytes) + 1
    num_blocks = pairs.select(blocks_needed).first()[0]
    salt_counts = (
        pairs.groupBy("family").agg(blocks_needed.alias("shares")).where("shares > 1")
    )
    salt = F.pmod(F.xxhash64("node", "partner"), F.col("shares"))

    payload = F.struct(
        *(name for name in pairs.columns if name not in ("node", "family"))
    )
    endpoints = F.arrays_zip(
        F.array("node", "partner").alias("node"), F.array(payload).alias("pair")
    )
    block_nodes = (
        skew_join(pairs, materialize_lookup(salt_counts), "family", "left")
        .select(
            F.pmod(F.xxhash64("family", salt), F.lit(num_blocks)).alias("block"),
            F.inline(endpoints),
        )
        .groupBy("block", "node")
        .agg(F.collect_list("pair").alias("pairs"))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_block(block: pa.Table) -> pa.Table:
        return compare(block).cast(arrow_schema)

    return (
        skew_join(block_nodes, texts, "node")
        .groupBy("block")
        .applyInArrow(compare_block, schema)
    )


def get_pair_indices(block: pa.Table) -> list[tuple[int, int]]:
    """Return the (node, partner) row indices of each pair in a block, preserving pair order."""
    pairs = block["pairs"].combine_chunks()
    node_to_idx = {
        tuple(node.values()): idx for idx, node in enumerate(block["node"].to_pylist())
    }
    partners = pairs.flatten().field("partner").to_pylist()
    partner_idx = (node_to_idx[tuple(node.values())] for node in partners)
    return list(zip(pairs.value_parent_indices().to_pylist(), partner_idx))
