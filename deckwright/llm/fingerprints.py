"""Document fingerprints based on locally consistent parsing.

A text's bytes are split into phrases, which are recursively grouped until a single root remains.
Each phrase is identified by a hash of its children. Boundaries are chosen by deterministic coin
tossing (Cole and Vishkin, 1986), which depends only on a few symbols to either side. Two
occurrences of a substring therefore get the same phrases and hashes regardless of their position,
except near their ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deckwright.llm.columns import map_texts
from deckwright.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from deckwright.llm.words import HASH_MULTIPLIER, mix64

FINGERPRINT_SCHEMA = "struct<root: long, sketch: array<int>>"
PHRASES_SCHEMA = "array<struct<level: long, start: long, end: long, name: long>>"
SKETCH_SIZE = 128

# Four rounds reduce 64-bit hashes to six possible labels: 128, 14, 8, 6.
_COIN_TOSS_ROUNDS = 4

# Parsing uses several machine words per input byte; batches of this size fit in the CPU cache.
_BATCH_BYTES = 1 << 17


def fingerprint(
    text: Column | str, sketch_size: int = SKETCH_SIZE, min_level: int = 2
) -> Column:
    """Return a struct with the text's `root` hash and a bottom-k `sketch` of its phrase hashes.

    Identical texts have identical fingerprints. The sketch contains the `sketch_size` smallest
    distinct hashes, truncated to 31 bits, of the root and the phrases at `min_level` or above.
    Phrase length roughly triples per level. Null or empty text has root 0 and an empty sketch.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        roots = np.zeros(len(texts), np.uint64)
        key_chunks = [np.zeros(0, np.int64)]
        for level, (hashes, _) in enumerate(
            _iter_parse_levels(Ragged.of_bytes(texts)), start=1
        ):
            is_root = hashes.lengths == 1
            roots[is_root] = hashes.values[hashes.offsets[:-1][is_root]]
            selected = (
                hashes
                if level >= min_level
                else hashes.at(hashes.offsets[:-1][is_root])
            )
            key_chunks.append(
                selected.rows << 31 | (selected.values >> np.uint64(33)).view(np.int64)
            )
        keys = np.sort(np.concatenate(key_chunks))
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 31)
        hashes = Ragged((keys & 0x7FFFFFFF).astype(np.int32), offsets)
        hashes = hashes.at(hashes.run_starts())
        bottom_k_idx = Ragged.of_ranges(
            hashes.offsets[:-1], np.minimum(hashes.lengths, sketch_size)
        )
        return to_struct_array(
            root=roots, sketch=hashes.at(bottom_k_idx.values).to_lists()
        )

    return map_texts(text, fingerprint_batch, FINGERPRINT_SCHEMA, _BATCH_BYTES)


def estimate_jaccard(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The result is 1 for identical texts, including empty ones, and exact if neither sketch is full.
    """
    left_sketch = left["sketch"]
    right_sketch = right["sketch"]
    sample = F.slice(
        F.sort_array(F.array_union(left_sketch, right_sketch)), 1, sketch_size
    )
    intersection = F.array_intersect(
        sample, F.array_intersect(left_sketch, right_sketch)
    )
    return F.coalesce(F.try_divide(F.size(intersection), F.size(sample)), F.lit(1.0))


def fingerprint_to_hex(col: Column) -> Column:
    """Encode a fingerprint as hex: 16 digits for the root, then 8 for each hash in the sketch."""
    hex_hashes = F.transform(col["sketch"], lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.lower(
        F.concat(F.lpad(F.hex(col["root"]), 16, "0"), F.array_join(hex_hashes, ""))
    )


def parse_phrases(text: Column | str) -> Column:
    """Return every phrase in a text's parse tree: its `level`, UTF-8 byte range and hash (`name`).

    Join on `name` to find substrings shared between texts. Null or empty text has no phrases.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.of_bytes(texts)
        chunks = [np.zeros((5, 0), np.int64)]
        for level, (hashes, starts) in enumerate(
            _iter_parse_levels(text_bytes), start=1
        ):
            ends = np.roll(starts, -1)
            ends[hashes.lasts] = text_bytes.offsets[1:][hashes.lengths > 0]
            text_starts = text_bytes.offsets[hashes.rows]
            levels = np.full(len(starts), level)
            signed = hashes.values.view(np.int64)
            chunks.append(
                np.stack(
                    [
                        hashes.rows,
                        levels,
                        starts - text_starts,
                        ends - text_starts,
                        signed,
                    ]
                )
            )
        table = np.concatenate(chunks, axis=1)
        rows, level, start, end, name = table.take(
            np.argsort(table[0], kind="stable"), axis=1
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return to_list_array(
            offsets, to_struct_array(level=level, start=start, end=end, name=name)
        )

    return map_texts(text, parse_batch, PHRASES_SCHEMA, _BATCH_BYTES)


def _iter_parse_levels(texts: Ragged) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield each level's phrase hashes and start byte offsets. Texts are skipped past their root."""
    symbols = texts
    starts = np.arange(len(texts.values))
    while len(starts):
        run_starts = symbols.run_starts()
        symbols = _collapse_runs(symbols, run_starts)
        boundaries = _find_phrase_boundaries(symbols)
        symbols = _hash_phrases(symbols, boundaries)
        starts = starts[run_starts[boundaries]]
        yield symbols, starts
        if (symbols.lengths == 1).any():
            active_idx = np.flatnonzero(np.repeat(symbols.lengths > 1, symbols.lengths))
            symbols = symbols.at(active_idx)
            starts = starts[active_idx]


def _collapse_runs(symbols: Ragged, run_starts: np.ndarray) -> Ragged:
    """Encode each run of equal symbols as one, since coin tossing needs adjacent symbols to differ."""
    run_lengths = np.diff(run_starts, append=len(symbols.values)).view(np.uint64)
    run_symbols = symbols.at(run_starts)
    return run_symbols.holding(run_lengths * HASH_MULTIPLIER + run_symbols.values)


def _find_phrase_boundaries(symbols: Ragged) -> np.ndarray:
    """Return phrase start indices: the start of each text and every local maximum of the labels.

    Each round relabels a symbol with the index and value of the lowest bit that differs from its
    left neighbour. Adjacent labels remain distinct, so maxima are 2 to 10 symbols apart.
    """
    labels = symbols.values
    text_starts = symbols.firsts
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_boundary = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_boundary[symbols.lasts] = False
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _hash_phrases(symbols: Ragged, boundaries: np.ndarray) -> Ragged:
    """Hash each phrase using only its symbols and their order."""
    positions = Ragged.of_ranges(0, np.diff(boundaries, append=len(symbols.values)))
    hashes = mix64(symbols.values ^ (positions.values.view(np.uint64) << np.uint64(56)))
    return Ragged(
        mix64(positions.holding(hashes).sums()),
        np.searchsorted(boundaries, symbols.offsets),
    )
