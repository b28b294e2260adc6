import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckwright.llm.lsh_forest import Forest
from deckwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from deckwright.llm.pairs import map_pair_blocks, get_pair_indices
from deckwright.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    create_df,
    generate_text,
    read_rows,
    tokenize_on_whitespace,
    add_conflicting_columns,
)


def compute_expected_rows(docs, threshold_percent: int):
    shingle_sets = []
    for _, text, *_ in docs:
        words = tuple(word[0] for word in tokenize_on_whitespace(text))
        shingle_sets.append(
            {hash(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    components = list(range(len(docs)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    for (doc_id, *_), shingles, component in zip(docs, shingle_sets, components):
        member_ids = [
            doc[0]
            for doc, doc_component in zip(docs, components)
            if doc_component == component and doc[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


@pytest.fixture(scope="module")
def tangled_docs() -> list[tuple]:
    """Build documents that cover difficult near-duplicate cases.

    Includes edited copies without their original, a chain of overlapping texts, shared
    boilerplate, and pairs at the similarity threshold.
    """
    rng = random.Random(1)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 2, 2, 2, 2, 3, 3, 4]))
        for _ in range(200)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 30))}" for _ in range(100)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    threshold_words = generate_text(rng, 24).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:21]),
        " ".join(threshold_words[4:]),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one\ttwo",
        "two one",
        "É",
        "é",
    ]
    texts += [
        long_text := generate_text(rng, 50_000),
        apply_random_edits(rng, long_text, 100),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (8, texts[9]),
        (None, texts[3]),
        (None, "alone"),
    ]


def test_components_match_brute_force_on_sample_documents(spark, medium_dir):
    expected = compute_expected_rows(read_rows(medium_dir), 85)
    assert to_multiset(near_duplicates(spark, medium_dir).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("percent, leaf_size", [(80, 8), (85, 2), (85, 400)])
def test_components_match_brute_force_for_any_leaf_size(
    spark, tangled_docs, percent, leaf_size
):
    forest = Forest.reaching(percent / 100, leaf_size=leaf_size)
    docs_df = add_conflicting_columns(create_df(spark, tangled_docs))
    result_df = find_near_duplicates(docs_df, SimilarityConfig(percent / 100), forest)
    assert to_multiset(result_df.collect()) == to_multiset(
        compute_expected_rows(tangled_docs, percent)
    )


def test_lsh_forest_splits_dense_branches_deeper_than_sparse_branches(spark):
    paths = [b"aaaaaaa", b"aaabbbb", b"aabaaaa", b"aabbbbb", b"baaaaaa", b"bzzzzzz"]
    rows = [
        (node, 0, int.from_bytes(path), 6) for node, path in enumerate(paths, start=1)
    ]
    entries_df = spark.createDataFrame(
        rows, "node long, region long, path long, members long"
    )
    pairs_df = (
        Forest(trees=1, leaf_size=2).neighbours(entries_df).select("node", "partner")
    )
    assert sorted(pairs_df.collect()) == [(1, 2), (3, 4), (5, 6)]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    expected_rows = [
        (1, text),
        (5, other_text),
        (6, None),
        (6, None),
        (7, ""),
        (None, "alone"),
        (3, "unlike"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (3, apply_random_edits(rng, text, 2)),
        (None, other_text),
        (None, "alone"),
    ]
    docs_df = add_conflicting_columns(create_df(spark, duplicate_rows + expected_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        add_conflicting_columns(create_df(spark, expected_rows)).collect()
    )


def test_skewed_group_is_split_across_blocks_without_losing_pairs(spark):
    def build_node_struct(node_id):
        return F.struct(node_id.cast("long").alias("id"), F.lit(10).alias("bytes"))

    def list_pairs(block: pa.Table) -> pa.Table:
        texts = block["text"].to_pylist()
        return pa.table(
            {"pairs": [[f"{texts[a]}-{texts[b]}" for a, b in get_pair_indices(block)]]}
        )

    texts_df = spark.range(500).select(
        build_node_struct(F.col("id")), F.col("id").cast("string")
    )
    pairs_df = spark.range(1, 500).select(
        build_node_struct(F.col("id")), build_node_struct(F.lit(0)), F.lit(0)
    )
    pairs_df = pairs_df.toDF("node", "partner", "family")
    texts_df = texts_df.toDF("node", "text")
    blocks = map_pair_blocks(
        pairs_df, texts_df, list_pairs, "pairs array<string>", 200
    ).collect()
    assert max(len(block.pairs) for block in blocks) < 80
    actual_pairs = [pair for block in blocks for pair in block.pairs]
    assert sorted(actual_pairs) == sorted(f"{node_id}-0" for node_id in range(1, 500))
