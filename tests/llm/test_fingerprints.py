import random
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from deckwright.llm.fingerprints import (
    fingerprint,
    fingerprint_to_hex,
    estimate_jaccard,
    parse_phrases,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text


def evaluate_column(spark, texts, column) -> list:
    rows = create_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def test_each_level_covers_text_and_phrase_hashes_do_not_collide(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 500,
        "aab" * 300,
        generate_text(random.Random(1), 2000, "abé"),
    ]
    substrings_by_hash = defaultdict(set)
    for text, phrases in zip(
        texts, evaluate_column(spark, texts, parse_phrases("text"))
    ):
        data, spans_by_level = (text or "").encode(), defaultdict(list)
        for level, start, end, phrase_hash in phrases:
            spans_by_level[level].append((start, end))
            substrings_by_hash[phrase_hash].add(data[start:end])
        assert all(
            b"".join(data[a:b] for a, b in spans) == data
            for spans in spans_by_level.values()
        )
        sizes = [len(data), *map(len, spans_by_level.values())]
        assert all(
            num_parents <= num_children // 2 + 1
            for num_children, num_parents in pairwise(sizes)
        )
        assert sizes[-1] == min(len(data), 1)
    assert all(len(substrings) == 1 for substrings in substrings_by_hash.values())


def test_substring_has_same_interior_phrases_at_any_offset(spark):
    rng = random.Random(2)
    substring = generate_text(rng, 3000, "abcdefgh")
    texts = [
        generate_text(rng, prefix_words, "abc")
        + substring
        + generate_text(rng, prefix_words + 3)
        for prefix_words in (0, 1, 50)
    ]
    distinct_parses = set()
    for text, phrases in zip(
        texts, evaluate_column(spark, texts, parse_phrases("text"))
    ):
        offset = text.index(substring)
        interior_phrases = [
            p
            for p in phrases
            if p.level <= 4 and 2000 < p.start - offset < len(substring) - 2000
        ]
        distinct_parses.add(
            tuple((p.level, p.start - offset, p.name) for p in interior_phrases)
        )
    assert len(distinct_parses) == 1 and len(distinct_parses.pop()) > 5000


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    long_text = generate_text(random.Random(3), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        "ba",
        "aa",
        "aab",
        "abb",
        long_text,
        long_text + ".",
    ]
    texts += reversed(texts)
    digests = evaluate_column(spark, texts, fingerprint_to_hex(fingerprint("text")))
    text_digest_pairs = {(text or "", digest) for text, digest in zip(texts, digests)}
    assert len(text_digest_pairs) == len(dict(text_digest_pairs)) == len(set(digests))


def test_jaccard_estimate_reflects_text_overlap(spark):
    rng = random.Random(4)
    text = generate_text(rng, 1000)
    other_text = generate_text(rng, 1000)
    midpoint = len(text) // 2
    texts = [
        text,
        text[midpoint:] + text[:midpoint],
        text[:midpoint] + other_text[midpoint:],
        other_text,
        None,
    ]
    similarity = estimate_jaccard(fingerprint("text"), fingerprint(F.lit(text)))
    identical, rotated, half_overlap, unrelated, empty = evaluate_column(
        spark, texts, similarity
    )
    assert (
        identical == 1
        and rotated > 0.9
        and 0.2 < half_overlap < 0.45
        and unrelated < 0.05
        and empty == 0
    )
    assert evaluate_column(
        spark, [None], estimate_jaccard(fingerprint("text"), fingerprint(F.lit("")))
    ) == [1]
