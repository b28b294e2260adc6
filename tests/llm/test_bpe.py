import base64
import os
import random
import struct
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from deckwright.errors import ConfigurationError
from deckwright.llm.bpe import SPLIT_PATTERN, BytePairTokenizer
from deckwright.llm.corpus import DEFAULT_VOCABULARY, read_tokenizer
from deckwright.llm.queries import bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_text,
    read_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


def test_sample_document_encoding_matches_tiktoken(spark, medium_dir, expected_ids):
    def build_expected_row(doc_id, text, *_):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = bpe_round_trip(spark, medium_dir).collect()
    assert to_multiset(actual) == to_multiset(
        build_expected_row(*row) for row in read_rows(medium_dir)
    )


def test_edge_case_texts_round_trip(spark, tokenizer, expected_ids):
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "　",
        "'",
        "'s",
        "'LL",
        "a",
        "é",
        "٣",
        "7",
        "!",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "".join(rng.choices("aeint", k=length)) for length in (*range(300), 50_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        "<|endoftext|>",
        "漢字" * 400,
        generate_text(rng, 100_000),
    ]
    encoded = create_df(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    for text, ids, decoded in encoded.select(
        "text", "ids", tokenizer.decode("ids")
    ).collect():
        assert ids == expected_ids(text or "") and decoded == (text or "").encode()


def test_assigned_unicode_characters_match_tiktoken(tokenizer, expected_ids):
    """Skip unassigned code points, as the two regex engines may use different Unicode versions."""
    characters = map(chr, range(sys.maxunicode // 4))
    characters = [
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [
        "'s ".join(characters[start : start + 256])
        for start in range(0, len(characters), 256)
    ]
    actual = tokenizer.encode_batch(pa.array(texts)).to_pylist()
    assert [
        hex(ord(t[0])) for t, ids in zip(texts, actual) if ids != expected_ids(t)
    ] == []


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_with_ties_and_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)})
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), len(tokens))))
    texts = [
        "".join(rng.choices("aab", k=size))
        for size in [*range(12)] * 20 + [256, 257, 900]
    ]
    actual = BytePairTokenizer(ranks).encode_batch(pa.array(texts)).to_pylist()
    assert actual == list(map(build_reference_encoder(ranks), texts))


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError):
        BytePairTokenizer(BYTE_RANKS | {b"ab": 300}).decode_batch(pa.array([[299]]))
    with pytest.raises(ConfigurationError):
        BytePairTokenizer({b"a": 0})
