import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckwright.llm.bloom import BloomFilter
from deckwright.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from deckwright.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    to_multiset,
    create_df,
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)


def tokenize(text) -> tuple:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def get_ngrams(words: tuple, length: int) -> list[tuple]:
    return (
        [words[i : i + length] for i in range(len(words) - length + 1)]
        if length
        else []
    )


def compute_expected_rows(docs, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in get_ngrams(tokenize(text), min(10, len(tokenize(text)))):
            item_ids_by_window[window].add(str(item_id))
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text, *_ in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(get_ngrams(words, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def generate_small_vocab_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a tiny vocabulary so exact, overlapping and near matches are common."""
    return "".join(
        rng.choice("aAÉé") + rng.choice([" ", ", ", "_", "\n"])
        for _ in range(num_words)
    )


@pytest.fixture
def tangled_dir(tmp_path) -> str:
    rng = random.Random(1)
    items = [
        generate_small_vocab_text(rng, num_words)
        for num_words in (7, 9, 10, 11, 25, 25, 40)
    ]
    items = [
        *enumerate([None, "", "?!", "Rare", "two words", *items, "a " * 12]),
        (4, "again"),
    ]
    texts = [generate_small_vocab_text(rng, rng.randint(0, 400)) for _ in range(60)] + [
        generate_small_vocab_text(rng, 30_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "RARE",
        "two",
        "words two-words again",
        items[9][1],
        "a " * 9,
    ]
    docs = [*enumerate(texts), (3, texts[3]), (3, "rare"), (None, "rare two words")]
    return write_corpus(tmp_path, documents=docs, benchmark=items * 2)


@pytest.mark.parametrize("tables", ["tangled_dir", "medium_dir"])
def test_contamination_matches_brute_force_window_lookup(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_expected_rows(
        read_rows(data_dir), read_rows(data_dir, "benchmark")
    )
    assert to_multiset(
        benchmark_contamination(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_prefix_filter_has_no_false_negatives_with_partial_containment(spark):
    def is_match(window: tuple, passage: tuple) -> bool:
        window_shingles = get_ngrams(window, 2)
        passage_shingles = get_ngrams(passage, 2)
        tolerance = len(window_shingles) - math.ceil(0.75 * len(window_shingles))
        neighbourhoods = (
            passage_shingles[max(i - tolerance, 0) : i + tolerance + 1]
            for i in range(len(window_shingles))
        )
        return (
            sum(
                shingle not in neighbours
                for shingle, neighbours in zip(window_shingles, neighbourhoods)
            )
            <= tolerance
        )

    rng = random.Random(2)
    items = [
        (item_id, generate_small_vocab_text(rng, num_words))
        for item_id, num_words in enumerate((9, 12, 15))
    ]
    docs = [
        (doc_id, generate_small_vocab_text(rng, rng.randint(5, 60)))
        for doc_id in range(60)
    ]
    windows = [
        w
        for _, text in items
        for w in get_ngrams(tokenize(text), 12) or [tokenize(text)]
    ]
    config = MatchConfig(window_words=12, shingle_words=2, containment=0.75)
    rows = find_contamination(
        create_df(spark, docs), create_df(spark, items, "benchmark"), config
    )
    for row in (rows := rows.collect()):
        expected = {
            start + offset
            for window in windows
            for start, passage in enumerate(
                get_ngrams(tokenize(docs[row.doc_id][1]), len(window))
            )
            if is_match(window, passage)
            for offset in range(len(window))
        }
        assert {
            pos for start, end in row.spans for pos in range(start, end)
        } == expected
    assert 10 < sum(row.n_hit > 0 for row in rows) < len(docs)


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(random.Random(3), 12)
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, " ".join(item.split()[:9])])] * 2
    docs_df = add_conflicting_columns(
        create_df(spark, [*clean_rows, (1, f"x {item}"), (None, item)])
    )
    result_df = drop_contaminated(
        docs_df, add_conflicting_columns(create_df(spark, [(None, item)], "benchmark"))
    )
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.collect()) == to_multiset(
        add_conflicting_columns(create_df(spark, clean_rows)).collect()
    )


@pytest.mark.parametrize("max_blocks, most_passing", [(2, 20_000), (1 << 20, 1010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most_passing
):
    hashes_df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    bloom = BloomFilter.of(hashes_df.filter("id < 1000"), "hash", max_blocks)
    candidate_indices = bloom.passing(hashes_df.toArrow()["hash"].to_numpy())
    assert (
        np.array_equal(candidate_indices[:1000], np.arange(1000))
        and len(candidate_indices) <= most_passing
    )
