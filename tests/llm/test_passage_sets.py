from itertools import product

import numpy as np
import pytest

from deckwright.llm.near_duplicates import SimilarityConfig
from deckwright.llm.passage_sets import PassageSets
from deckwright.llm.words import mix64


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("vocabulary", [3, 12, 1000])
def test_all_similar_pairs_are_found_and_pass_prefix_filter(threshold, vocabulary):
    rng = np.random.default_rng(vocabulary)
    width = 10
    config = SimilarityConfig(threshold)
    original = rng.integers(vocabulary, size=160)
    edited = np.insert(np.delete(original, [20, 90]), [5, 50, 51, 120], vocabulary)
    doc_hashes = [mix64(tokens.astype(np.uint64)) for tokens in (original, edited)]
    shingle_sets = [
        [set(hashes[i : i + width].tolist()) for i in range(len(hashes) - 9)]
        for hashes in doc_hashes
    ]
    similar_pairs = [
        (left_start, right_start, left & right)
        for (left_start, left), (right_start, right) in product(
            *map(enumerate, shingle_sets)
        )
        if config.reached(len(left & right), len(left | right))
    ]
    passage_sets = [PassageSets(hashes, width, config) for hashes in doc_hashes]
    assert similar_pairs
    for side, starts in enumerate(passage_sets[0].resembling(passage_sets[1])):
        assert set(starts) == {pair[side] for pair in similar_pairs}

    def get_prefixes(passages: PassageSets) -> list[list[int]]:
        doc_frequencies = np.where(
            np.isin(passages.known, np.intersect1d(*doc_hashes)),
            2 + passages.known % 3,
            1,
        )
        return passages.prefixes(
            np.arange(len(passages.sizes)), doc_frequencies
        ).tolist()

    candidate_spans = {
        (first, last)
        for (shingle, size, max_size, first, last), right_prefix in product(
            *map(get_prefixes, passage_sets)
        )
        if shingle == right_prefix[0]
        and size <= right_prefix[2]
        and right_prefix[1] <= max_size
    }
    for left_start, _, shared_shingles in similar_pairs:
        positions = [
            i
            for i in range(left_start, left_start + width)
            if int(doc_hashes[0][i]) in shared_shingles
        ]
        assert any(
            first <= positions[0] and positions[-1] <= last
            for first, last in candidate_spans
        )


def test_edited_copy_is_matched_without_pairwise_comparison(monkeypatch):
    compared_starts = []
    original_members = PassageSets._members

    def members_spy(self, starts, *columns):
        compared_starts.extend(starts)
        return original_members(self, starts, *columns)

    monkeypatch.setattr(PassageSets, "_members", members_spy)
    original = np.arange(5000)
    edited = np.where(original % 200 < 5, original + 5000, original)[
        original % 200 != 100
    ]
    doc_hashes = [mix64(tokens.astype(np.uint64)) for tokens in (original, edited)]
    left, right = (PassageSets(hashes, 46, SimilarityConfig()) for hashes in doc_hashes)
    for hashes, starts in zip(doc_hashes, left.resembling(right)):
        assert starts.tolist() == list(range(len(hashes) - 45))
    assert len(compared_starts) == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("vocabulary", [4, 15, 1000])
def test_reordered_and_repeated_segments_match_brute_force(threshold, vocabulary):
    rng = np.random.default_rng(vocabulary)
    width = 10
    config = SimilarityConfig(threshold)
    segments = [rng.integers(vocabulary, size=size) for size in rng.integers(1, 25, 20)]
    orderings = rng.integers(len(segments), size=(2, 25))
    doc_hashes = [
        mix64(np.concatenate([segments[i] for i in ordering]).astype(np.uint64))
        for ordering in orderings
    ]
    shingle_sets = [
        [set(hashes[i : i + width].tolist()) for i in range(len(hashes) - 9)]
        for hashes in doc_hashes
    ]
    is_similar = [
        config.reached(len(a & b), len(a | b)) for a, b in product(*shingle_sets)
    ]
    is_similar = np.reshape(is_similar, (len(shingle_sets[0]), -1))
    left, right = (PassageSets(hashes, width, config) for hashes in doc_hashes)
    left_starts, right_starts = left.resembling(right)
    assert is_similar.any()
    assert left_starts.tolist() == np.flatnonzero(is_similar.any(axis=1)).tolist()
    assert right_starts.tolist() == np.flatnonzero(is_similar.any(axis=0)).tolist()
