import random
import re
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from deckwright.errors import ConfigurationError
from deckwright.llm.near_duplicates import SimilarityConfig
from deckwright.llm.passage_sets import PassageSets
from deckwright.llm.passages import (
    PassageSearchConfig,
    _shard_prefixes,
    _count_shard_shingles,
    find_repeated_passages,
    remove_repeated_passages,
)
from deckwright.llm.queries import repeated_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    create_df,
    generate_text,
    ranges,
    read_rows,
    tokenize_on_whitespace,
    add_conflicting_columns,
)


def find_exact_duplicates(docs, length: int) -> tuple[dict, dict]:
    """Find passages of `length` words that occur in more than one document.

    Returns two mappings from document ID to code point positions: those in passages shared
    with any other document, and those in passages shared with an earlier document.
    """
    occurrences_by_hash = defaultdict(list)
    for doc_id, text, *_ in docs:
        words = tokenize_on_whitespace(text)
        tokens = tuple(word[0] for word in words)
        for i in range(len(words) - length + 1):
            char_range = range(words[i].start(), words[i + length - 1].end())
            occurrences_by_hash[hash(tokens[i : i + length])].append(
                (doc_id, char_range)
            )
    repeated = defaultdict(set)
    redundant = defaultdict(set)
    for occurrences in occurrences_by_hash.values():
        doc_ids = {doc_id for doc_id, _ in occurrences}
        for doc_id, char_range in occurrences if len(doc_ids) > 1 else ():
            repeated[doc_id].update(char_range)
            redundant[doc_id].update(char_range if doc_id > min(doc_ids) else ())
    return repeated, redundant


def find_near_duplicates(texts: list[str]) -> tuple[dict, dict]:
    """Find 50-word passages with a Jaccard similarity of at least 0.8 by brute force.

    The result has the same format as `find_exact_duplicates`. Assumes that two texts share at
    most one span, measured from its first to its last shared word.
    """
    words = [tokenize_on_whitespace(text) for text in texts]
    tokens = [tuple(word[0] for word in doc_words) for doc_words in words]
    shingles = [
        [hash(doc_tokens[i : i + 5]) for i in range(len(doc_tokens) - 4)]
        for doc_tokens in tokens
    ]
    passages = [
        [set(doc_shingles[i : i + 46]) for i in range(len(doc_shingles) - 45)]
        for doc_shingles in shingles
    ]
    repeated = defaultdict(set)
    redundant = defaultdict(set)
    for doc_id, other_id in permutations(range(len(texts)), 2):
        shared_shingles = set()
        for left, right in product(passages[doc_id], passages[other_id]):
            if 5 * len(left & right) >= 4 * len(left | right):
                shared_shingles |= left & right
        positions = [
            i
            for i, shingle in enumerate(shingles[doc_id])
            if shingle in shared_shingles
        ]
        if positions and positions[-1] - positions[0] >= 45:
            char_range = range(
                words[doc_id][positions[0]].start(),
                words[doc_id][positions[-1] + 4].end(),
            )
            repeated[doc_id].update(char_range)
            if other_id < doc_id:
                redundant[doc_id].update(char_range)
    return repeated, redundant


def spans_to_positions(spans) -> set[int]:
    return {pos for start, end in spans for pos in range(start, end)}


def test_finds_all_exact_duplicates_in_sample_and_preserves_clean_documents(
    spark, medium_dir
):
    docs = read_rows(medium_dir)
    (repeated, redundant), (overlapping_docs, _) = find_exact_duplicates(
        docs, 50
    ), find_exact_duplicates(docs, 20)
    rows = repeated_passages(spark, medium_dir).collect()
    assert len(rows) == len(docs) and len(repeated) > 100
    texts_by_id = {doc_id: text for doc_id, text, *_ in docs}
    for row in rows:
        assert repeated[row.doc_id] <= spans_to_positions(row.repeated_spans)
        assert redundant[row.doc_id] <= spans_to_positions(row.removed_spans)
        assert len(row.text) == len(texts_by_id[row.doc_id]) - row.removed_chars
        assert row.doc_id in overlapping_docs or (
            row.text == texts_by_id[row.doc_id] and not row.has_repeats
        )


def test_finds_exact_duplicates_when_earliest_copies_are_heavily_edited(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 120)
    variants = [
        apply_random_edits(rng, passage, num_edits)
        for num_edits in (15, 12, 10, *[3] * 30, 0, 0)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))}\n{variant} {generate_text(rng, 30)}"
        for variant in variants
    ]
    docs = list(enumerate([*texts, "a b c " * 40, "a b c " * 50]))
    config = PassageSearchConfig(
        min_words=25, resemblance=SimilarityConfig(threshold=1.0)
    )
    repeated, redundant = find_exact_duplicates(docs, 25)
    for row in find_repeated_passages(create_df(spark, docs), config).collect():
        assert spans_to_positions(row.repeated) == repeated[row.doc_id]
        assert spans_to_positions(row.redundant) == redundant[row.doc_id]


def test_finds_edited_passages_and_ignores_short_or_dissimilar_ones(spark):
    rng, docs, expected = random.Random(2), [], {}
    for base_id in range(0, 600, 4):
        words = generate_text(rng, 70).split()
        edited = " ".join([*words[:35], "other", *words[36:]])
        dissimilar = " ".join(
            "other" if i % 12 == 0 else word for i, word in enumerate(words)
        )
        for offset, variant in enumerate(
            [" ".join(words), edited, " ".join(words[:45]), dissimilar]
        ):
            prefix = generate_text(rng, rng.randint(1, 80))
            docs.append(
                (base_id + offset, f"{prefix} {variant} {generate_text(rng, 20)}")
            )
            span = (len(prefix) + 1, len(prefix) + 1 + len(variant))
            expected[base_id + offset] = (
                (span,) if offset < 2 else (),
                [base_id] if offset == 1 else [],
            )
    rows = find_repeated_passages(create_df(spark, docs)).collect()
    mismatches = [
        row
        for row in rows
        if (ranges(row.repeated), row.source_ids) != expected[row.doc_id]
    ]
    assert not mismatches


def test_minhash_count_is_derived_from_miss_rate():
    assert PassageSearchConfig().hashes == 8
    assert PassageSearchConfig(miss_rate=1e-7).hashes == 13
    assert PassageSearchConfig(min_shared=1).hashes == 6
    assert PassageSearchConfig(resemblance=SimilarityConfig(threshold=1.0)).hashes == 2
    with pytest.raises(ConfigurationError):
        PassageSearchConfig(miss_rate=0)


def test_removal_preserves_first_occurrence_and_all_rows(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 50)
    single_doc_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 100_000)
    unchanged_rows = [
        (None, f"😀 {passage}"),
        (2, f"{single_doc_passage} {single_doc_passage}"),
        (2, f"{single_doc_passage} {single_doc_passage}"),
        (4, long_text),
    ]
    unchanged_rows += [(9, text) for text in EDGE_CASE_TEXTS * 2]
    expected_by_input = {
        f"é😀 {passage.replace('a', 'A')}\nend": "é😀 \nend",
        f"{long_text} tail": " tail",
    }
    docs_df = add_conflicting_columns(
        create_df(spark, unchanged_rows + [(5, text) for text in expected_by_input])
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        unchanged_rows + [(5, t) for t in expected_by_input.values()]
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("in_one_text", [False, True])
def test_finds_near_duplicate_when_all_shared_shingles_occur_in_earlier_texts(
    spark, in_one_text
):
    rng = random.Random(7)
    originals = [generate_text(rng, 55).split() for _ in range(12)]
    shingles = [" ".join(words[i : i + 5]) for words in originals for i in range(51)]
    earlier_texts = [
        f"{generate_text(rng, 46)} {shingle} {generate_text(rng, 46)}"
        for shingle in shingles * 2
    ]
    edited_copies = [[*words[:27], "changed", *words[28:]] for words in originals]
    texts = [" ".join(earlier_texts)] if in_one_text else earlier_texts
    texts += map(" ".join, originals + edited_copies)
    result_df = find_repeated_passages(create_df(spark, enumerate(texts)))
    source_ids_by_doc = dict(
        result_df.filter("size(source_ids) > 0")
        .select("doc_id", "source_ids")
        .collect()
    )
    copy_ids = range(len(texts) - len(edited_copies), len(texts))
    assert source_ids_by_doc == {
        copy_id: [copy_id - len(originals)] for copy_id in copy_ids
    }


def generate_template_variants(rng: random.Random) -> list[str]:
    """Generate template variants: heavily edited, lightly edited, then near-duplicate pairs."""
    template = generate_text(rng, 60)
    variants = [apply_random_edits(rng, template, rng.randint(3, 5)) for _ in range(40)]
    variants += [template, *(apply_random_edits(rng, template, 1) for _ in range(9))]
    for _ in range(15):
        base_variant = apply_random_edits(rng, template, 2)
        variants += [base_variant, apply_random_edits(rng, base_variant, 1)]
    return [
        f"{generate_text(rng, rng.randint(0, 6))} {variant} {generate_text(rng, 3)}"
        for variant in variants
    ]


def test_duplicates_in_template_variants_match_brute_force(spark):
    texts = generate_template_variants(random.Random(9))
    repeated, redundant = find_near_duplicates(texts)
    assert len(redundant) > 15
    for row in find_repeated_passages(create_df(spark, enumerate(texts))).collect():
        assert spans_to_positions(row.repeated) == repeated[row.doc_id]
        assert spans_to_positions(row.redundant) == redundant[row.doc_id]


def test_finds_chained_near_duplicates(spark):
    # Generate chains of three texts in which the third is similar only to the second.
    rng, texts = random.Random(8), []
    for _ in range(20):
        words = generate_text(rng, 60).split()
        texts.append(" ".join(words))
        for position in (20, 40):
            words[position] = "changed"
            texts.append(" ".join(words))
    repeated, redundant = find_near_duplicates(texts)
    assert set(redundant) == {doc_id for doc_id in range(60) if doc_id % 3}
    for row in find_repeated_passages(create_df(spark, enumerate(texts))).collect():
        assert spans_to_positions(row.repeated) == repeated[row.doc_id]
        assert spans_to_positions(row.redundant) == redundant[row.doc_id]


def test_batched_prefixes_match_per_text_results_in_few_passes(monkeypatch):
    # Generate variants of one short text and one long text.
    rng = random.Random(4)
    config = PassageSearchConfig()
    short_text = generate_text(rng, 80)
    long_text = generate_text(rng, 9000)
    texts = [
        f"é {apply_random_edits(rng, short_text if i % 100 else long_text, 2)}"
        for i in range(1, 301)
    ]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    shared_spans = pa.array(
        [[(0, len(text.split()) - 49)] for text in texts], spans_type
    )
    resolved_spans = pa.array([[(5, 9)] * (i % 2) for i in range(300)], spans_type)
    columns = [range(300), range(300), texts, shared_spans, resolved_spans]
    shard = pa.table(columns, ["node", "number", "text", "shared", "settled"])
    shingle_counts = _count_shard_shingles(shard, config)

    def get_prefixes(batch: pa.Table) -> list[list[tuple]]:
        prefix_lists = _shard_prefixes(batch, shingle_counts, config)[
            "prefixes"
        ].to_pylist()
        return [
            sorted(tuple(prefix.values()) for prefix in prefixes)
            for prefixes in prefix_lists
        ]

    per_text_prefixes = [get_prefixes(shard.slice(i, 1))[0] for i in range(300)]
    batch_sizes = []
    original_prefix_rows = PassageSets._prefix_rows

    def prefix_rows_spy(self, starts, *ranks):
        batch_sizes.append(len(starts))
        return original_prefix_rows(self, starts, *ranks)

    monkeypatch.setattr(PassageSets, "_prefix_rows", prefix_rows_spy)
    assert (
        sum(map(bool, per_text_prefixes)) > 200
        and get_prefixes(shard) == per_text_prefixes
    )
    assert len(batch_sizes) <= 10


def test_grouping_by_prefix_shingle_uses_hash_aggregate(spark, monkeypatch, capsys):
    docs_df = create_df(
        spark, enumerate(generate_template_variants(random.Random(9))[:4])
    )
    original_checkpoint = type(docs_df).checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", explain_and_checkpoint)
    find_repeated_passages(docs_df)
    aggregate_operators = re.findall(
        r"(\w+Aggregate)\(keys?=\[shingle", capsys.readouterr().out
    )
    assert set(aggregate_operators) == {"HashAggregate"}
