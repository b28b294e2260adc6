"""Vectorized tokenization of texts into 64-bit word and word n-gram hashes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deckwright.llm.ragged import Ragged

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_normalization_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Words are delimited either by ASCII whitespace or by any non-alphanumeric ASCII character.
WHITESPACE_TABLE = build_normalization_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = build_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts: one row of word hashes per text, plus each word's byte offsets."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    folded: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> "Words":
        """Tokenize `texts` using a table from `build_normalization_table`."""
        raw = Ragged.of_bytes(texts)
        normalized = np.frombuffer(raw.values.tobytes().translate(table), np.uint8)
        starts, ends = find_runs(raw.holding(normalized != _SPACE))
        hashes = Ragged(
            span_hashes(normalized, starts, ends), np.searchsorted(starts, raw.offsets)
        )
        return cls(hashes, starts, ends, normalized)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as lowercased strings."""
        spans = Ragged.of_ranges(
            self.starts[indices], self.ends[indices] - self.starts[indices]
        )
        return spans.holding(self.folded[spans.values]).to_binary().cast(pa.string())


def find_runs(classes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of a nonzero class. Runs never span rows."""
    boundaries = np.append(classes.run_starts(), len(classes.values))
    nonzero_runs = np.flatnonzero(classes.values[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic odd multipliers, each of which permutes well-mixed hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER
    ) | np.uint64(1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span `data[start:end]`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(u64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    blocks = Ragged.of_ranges(1, (lengths[long_spans] - 1) // 8)
    span = long_spans[blocks.rows]
    offset = 8 * blocks.values
    tail = (
        u64_view[starts[span] + offset]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += blocks.holding(
        mix64(mix64(tail) + offset.view(np.uint64))
    ).sums()
    return mix64(hashes + lengths.view(np.uint64))


def ngram_hashes(tokens: Ragged, n: int, *, whole_if_short: bool = False) -> Ragged:
    """Hash every window of `n` consecutive tokens in each row, in order.

    Rows with fewer than `n` tokens produce no n-grams by default. With `whole_if_short`, a short
    non-empty row produces a single hash of all its tokens.
    """
    counts = np.maximum(tokens.lengths - n + 1, 0)
    short_rows = np.flatnonzero((counts == 0) & (tokens.lengths > 0) & whole_if_short)
    counts[short_rows] = 1
    ngram_starts = Ragged.of_ranges(tokens.offsets[:-1], counts)

    padded = np.concatenate([tokens.values, np.zeros(n, np.uint64)])
    rolling_hashes = tokens.values.copy()
    for step in range(1, n):
        finished_offsets = tokens.offsets[
            short_rows[tokens.lengths[short_rows] <= step]
        ]
        finished_hashes = rolling_hashes[finished_offsets]
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
        rolling_hashes[finished_offsets] = finished_hashes
    return ngram_starts.holding(mix64(rolling_hashes[ngram_starts.values]))
