"""Near-duplicate detection: MinHash candidates from an LSH forest, verified on full shingle sets.

Exact duplicates are first collapsed into a single node. The forest's candidate pairs then connect
almost all similar documents. It only skips pairs in dense regions; those are covered by an exact
prefix-filter join, which stays small by excluding pairs already in the same connected component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError
from deckwright.llm.columns import (
    sanitize_text,
    map_texts,
    iter_text_batches,
    text_hash,
)
from deckwright.llm.lsh_forest import (
    LABELS_SCHEMA,
    Forest,
    build_hub_pairs,
    find_colliding_entries,
)
from deckwright.llm.pairs import map_pair_blocks, get_pair_indices, get_node_texts
from deckwright.llm.ragged import Ragged, is_in_sorted, to_struct_array
from deckwright.llm.words import WHITESPACE_TABLE, Words, ngram_hashes
from deckwright.operators.components import connected_components
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text with fewer than
    `shingle_words` words forms a single shingle; a text with no words never matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ConfigurationError(
                f"{self} needs a threshold in (0, 1] and a word per shingle"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        word_hashes = Words.of(texts, WHITESPACE_TABLE).hashes
        return ngram_hashes(
            word_hashes, self.shingle_words, whole_if_short=True
        ).distinct()

    def reached(self, overlap, union_size):
        """Check `overlap / union_size >= threshold` in integer arithmetic, on numbers or columns."""
        return overlap * 10**6 >= union_size * round(self.threshold * 10**6)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: Forest | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Matching documents form connected components. Each is identified by its smallest id, and rows
    with that id are marked `kept`. The default forest misses one in ten million matches at the
    threshold, and far fewer above it. There are no false positives.

    Null text is treated as empty. Duplicate rows and ids are each evaluated on their own text.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    members = _members(docs, config, forest, doc_id, text)
    return members.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    forest: Forest | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` component, plus all rows with no words.

    If several rows share a component's smallest id, the row hash breaks the tie.
    """
    members = materialize(
        _members(docs, config, forest, doc_id, text).filter("n_shingles > 0")
    )
    tied_roots = members.filter("kept").groupBy("root").count().filter("count > 1")
    duplicates = materialize_lookup(
        members.filter("not kept")
        .unionByName(skew_join(members.filter("kept"), tied_roots, "root", "left_semi"))
        .select(F.struct("doc_id", "node").alias("name"), "root", "kept")
        .distinct()
    )
    join_key = F.struct(F.col(doc_id).alias("doc_id"), _node_key(text).alias("node"))
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("name"))
    tied_rows = skew_join(keyed_docs, duplicates.filter("kept"), "name")
    deduped_rows = tied_rows.groupBy("root").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    unaffected_rows = skew_join(keyed_docs, duplicates, "name", "left_anti")
    return unaffected_rows.select("row.*").union(deduped_rows.select("row.*"))


def _node_key(text: str) -> Column:
    return F.struct(
        text_hash(text).alias("key"), F.octet_length(sanitize_text(text)).alias("bytes")
    )


def _members(
    docs: DataFrame,
    config: SimilarityConfig,
    forest: Forest | None,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each row's id, node and shingle count, with its component's root and smallest id."""
    forest = forest or Forest.reaching(config.threshold)
    docs = docs.select(F.col(doc_id), _node_key(text), sanitize_text(text)).toDF(
        "doc_id", "node", "text"
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = config.sets(texts)
        return to_struct_array(
            n_shingles=shingle_sets.lengths, labels=forest.labels(shingle_sets)
        )

    signature = map_texts(
        "text", compute_signatures, f"struct<n_shingles: long, labels: {LABELS_SCHEMA}>"
    )
    doc_signatures = materialize(
        docs.withColumn("signed", signature).select("doc_id", "node", "signed.*")
    )
    entries = materialize(
        find_colliding_entries(doc_signatures.dropDuplicates(["node"]))
    )
    roots = materialize_lookup(
        _find_components(entries, docs.drop("doc_id"), config, forest)
    )

    doc_roots = skew_join(doc_signatures.drop("labels"), roots, "node", "left")
    doc_roots = doc_roots.withColumn("root", F.coalesce("root", "node"))
    components = (
        doc_roots.filter("n_shingles > 0")
        .groupBy("root")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    )
    return (
        skew_join(doc_roots, components.filter("rows > 1"), "root", "left")
        .withColumn("component_id", F.coalesce("first_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_components(
    entries: DataFrame, docs: DataFrame, config: SimilarityConfig, forest: Forest
) -> DataFrame:
    """Return `node` and its component's `root` for every matched node that is not itself a root."""
    dense_entries = forest.crowded(entries)
    candidates = _deduplicate_pairs(
        forest.neighbours(entries).union(build_hub_pairs(dense_entries))
    )
    texts = get_node_texts(entries, docs)
    roots = connected_components(_verify_pairs(candidates, texts, config))

    dense_nodes = skew_join(
        texts.join(dense_entries.select("node").distinct(), "node"),
        roots,
        "node",
        "left",
    )
    cross_candidates = _deduplicate_pairs(
        _find_cross_component_candidates(dense_nodes, config)
    )
    cross_edges = materialize(_verify_pairs(cross_candidates, texts, config))
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(roots.union(cross_edges))
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    pair_key = F.greatest("node", "partner").alias("node"), F.least(
        "node", "partner"
    ).alias("partner")
    return materialize(pairs.groupBy(*pair_key).agg(F.min("family").alias("family")))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges with the same connectivity as the `pairs` that meet the similarity threshold."""

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].combine_chunks()
        texts = block["text"].combine_chunks()
        shingle_sets = [
            shingles
            for batch in iter_text_batches(texts)
            for shingles in config.sets(batch)
        ]
        roots = np.arange(len(shingle_sets))
        for left_idx, right_idx in get_pair_indices(block):
            min_root, max_root = sorted((roots[left_idx], roots[right_idx]))
            if min_root != max_root:
                left_set = shingle_sets[left_idx]
                right_set = shingle_sets[right_idx]
                overlap = np.count_nonzero(is_in_sorted(left_set, right_set))
                if config.reached(overlap, len(left_set) + len(right_set) - overlap):
                    roots[roots == max_root] = min_root
        non_root_idx = np.flatnonzero(roots != np.arange(len(shingle_sets)))
        return pa.table(
            {"node": nodes.take(non_root_idx), "root": nodes.take(roots[non_root_idx])}
        )

    node_type = texts.schema["node"].dataType.simpleString()
    return map_pair_blocks(
        pairs, texts, verify_block, f"node {node_type}, root {node_type}"
    )


def _find_cross_component_candidates(
    nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Use prefix filtering to find every pair of `nodes` that could connect two components.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the number
    either has remaining (`left`) from their first common shingle onwards. Sets with the same
    shingle, remaining count, size and component are tested as one equivalence class, so a large
    component costs little more than a single set.
    """
    shingle_sets = map_texts(
        "text", lambda texts: config.sets(texts).to_lists(), "array<long>"
    )
    root = F.coalesce("root", "node").alias("root")
    nodes = materialize(nodes.select("node", root, shingle_sets.alias("set")))
    set_size = F.size("set").cast("long").alias("size")
    shingles = nodes.select("node", "root", set_size, F.explode("set").alias("shingle"))
    frequencies = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    prefixes = materialize(
        skew_join(shingles, frequencies, "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(config.reached(F.col("left"), F.col("size")))
        .select("node", F.struct("shingle", "left", "size", "root").alias("class"))
    )

    def can_match(max_overlap: Column, total_size: Column) -> Column:
        return config.reached(max_overlap, total_size - max_overlap)

    larger = F.col("larger")
    smaller = F.col("smaller")
    classes = prefixes.select("class.shingle", "class").distinct()
    indexed = classes.toDF("shingle", "smaller").filter(
        can_match(smaller["left"], 2 * smaller["size"])
    )
    class_pairs = skew_join(
        classes.toDF("shingle", "larger"), indexed, "shingle"
    ).filter(
        (larger["root"] != smaller["root"])
        & (larger["size"] >= smaller["size"])
        & can_match(
            F.least(larger["left"], smaller["left"]), larger["size"] + smaller["size"]
        )
    )
    pairs = skew_join(class_pairs, prefixes.toDF("node", "larger"), "larger")
    pairs = skew_join(pairs, prefixes.toDF("partner", "smaller"), "smaller")
    return pairs.select("node", "partner", F.xxhash64(smaller["root"]).alias("family"))
