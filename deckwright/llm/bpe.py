"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

Texts are pre-tokenized by a regex, and each batch's distinct pieces are bucketed by length into
padded matrices of token ids. Each iteration merges the leftmost lowest-rank pair in every row and
compacts the row; rows with no merges left are removed from the matrix. Ranks are the token ids.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError
from deckwright.llm.columns import map_texts
from deckwright.llm.ragged import Ragged
from deckwright.llm.words import HASH_MULTIPLIER

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Exclusive upper bound on token ids, which limits the data sent to tasks. Also the sentinel for
# padding and for pairs that cannot be merged.
MAX_TOKENS = _NONE = 1 << 20

# Matrix widths per length bucket. Each iteration scans the full row, so longer pieces use a heap.
_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)

# Larger than the default batch size, because each distinct piece is encoded once per batch.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class _PairTable:
    """An open-addressing hash table that maps a pair of adjacent token ids to their merged id."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "_PairTable":
        pairs = {
            _pair_key(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        size = 4 << len(pairs).bit_length()
        table = cls(np.full(size, -1, np.int64), np.full(size, _NONE, np.int32))
        initial_slots = table._home(np.fromiter(pairs, np.int64, len(pairs))).tolist()
        for slot, (key, rank) in zip(initial_slots, pairs.items()):
            while table.keys[slot] >= 0:
                slot = (slot + 1) % size
            table.keys[slot], table.merged[slot] = key, rank
        return table

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_key(left.astype(np.int64), right).ravel()
        slots = self._home(keys)
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self.merged[slots].reshape(left.shape)

    def to_dict(self) -> dict[int, int]:
        is_occupied = self.keys >= 0
        return dict(
            zip(self.keys[is_occupied].tolist(), self.merged[is_occupied].tolist())
        )

    def _home(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(65 - len(self.keys).bit_length())
        return (keys.view(np.uint64) * HASH_MULTIPLIER >> shift).view(np.int64)


class BytePairTokenizer:
    """A byte-level BPE tokenizer matching tiktoken's `encode_ordinary` (no special tokens)."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary needs a rank for each of 256 bytes"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        if len(tokens) < len(ranks) or min(tokens) < 0 or max(tokens) >= MAX_TOKENS:
            raise ConfigurationError(
                f"Ranks must differ and lie between 0 and {MAX_TOKENS - 1}"
            )
        self._pattern = pattern
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable.of(ranks)

    @classmethod
    def from_file(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN):
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids; null or empty text gives an empty array."""
        return map_texts(text, self.encode_batch, "array<int>", _BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to bytes; null gives empty bytes, and an unknown id fails the job.

        The result is binary because a partial token sequence may end mid-character.
        """

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return F.arrow_udf(decode_ids, "binary")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        split = regex.compile(self._pattern).findall
        pieces = pa.array(
            map(split, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )
        dict_array = pieces.flatten().cast(pa.binary()).dictionary_encode()
        piece_tokens = Ragged.of_lists(
            self._encode_pieces(dict_array.dictionary).take(dict_array.indices)
        )
        return Ragged(
            piece_tokens.values, piece_tokens.offsets[pieces.offsets.to_numpy()]
        ).to_lists()

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        def decode_row(ids: np.ndarray) -> bytes:
            tokens = self._tokens.take(ids)
            if tokens.null_count:
                raise ValueError("An id is not in the vocabulary")
            return Ragged.of_bytes(tokens).values.tobytes()

        return pa.array(
            map(decode_row, Ragged.of_lists(id_lists)), pa.binary(), size=len(id_lists)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece to token ids. A piece already in the vocabulary maps to its own id."""
        piece_bytes = Ragged.of_bytes(pieces)
        ids = self._byte_ids[piece_bytes.values]
        starts = piece_bytes.offsets[:-1]
        lengths = piece_bytes.lengths
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NONE).to_numpy()

        # The output has one slot per byte; a piece's tokens fill the start of its byte range.
        result = np.full(len(ids), _NONE, np.int32)
        result[starts[vocab_ids != _NONE]] = vocab_ids[vocab_ids != _NONE]
        buckets = np.where(vocab_ids == _NONE, np.searchsorted(_WIDTHS, lengths), -1)
        for bucket, width in enumerate(_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            positions = starts[piece_indices, None] + np.arange(width)
            in_piece = np.arange(width) < lengths[piece_indices, None]
            matrix = np.where(
                in_piece, ids.take(positions, mode="clip"), np.int32(_NONE)
            )
            for rows, merged in _merge_rows(matrix, self._pairs):
                is_token = merged != _NONE
                result[positions[rows, : merged.shape[1]][is_token]] = merged[is_token]

        oversized = np.flatnonzero(buckets == len(_WIDTHS))
        pairs = self._pairs.to_dict() if len(oversized) else {}
        for start, end in zip(starts[oversized], piece_bytes.offsets[oversized + 1]):
            result[start:end] = _merge_by_heap(ids[start:end].tolist(), pairs)
        return (
            piece_bytes.holding(result).at(np.flatnonzero(result != _NONE)).to_lists()
        )


def _pair_key(left, right):
    return left * (_NONE + 1) + right


def _merge_rows(
    ids: np.ndarray, pairs: _PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply all BPE merges to each row of a padded matrix, yielding row indices and final ids."""
    rows = np.arange(len(ids))
    ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=_NONE)
    ranks = pairs.find(ids, np.roll(ids, -1, axis=1))
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), merge_pos]
        is_active = merged != _NONE
        yield rows[~is_active], ids[~is_active, :-1]

        keep_mask = np.repeat(is_active[:, None], ids.shape[1], axis=1)
        keep_mask[is_active, merge_pos[is_active] + 1] = False
        rows = rows[is_active]
        merge_pos = merge_pos[is_active]
        merged = merged[is_active]
        shape = (len(rows), ids.shape[1] - 1)
        ids = ids[keep_mask].reshape(shape)
        ranks = ranks[keep_mask].reshape(shape)

        # The last column is padding, so index -1 is a safe left neighbor for the first column.
        row_indices = np.arange(len(rows))
        ids[row_indices, merge_pos] = merged
        ranks[row_indices, merge_pos] = pairs.find(
            merged, ids[row_indices, merge_pos + 1]
        )
        ranks[row_indices, merge_pos - 1] = pairs.find(
            ids[row_indices, merge_pos - 1], merged
        )


def _merge_by_heap(ids: list[int], pairs: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to one long piece in O(n log n); vacated positions become padding."""
    ids = [_NONE, *ids, _NONE]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def get_rank(pos: int) -> int:
        return pairs.get(_pair_key(ids[pos], ids[next_pos[pos]]), _NONE)

    heap = sorted((get_rank(pos), pos) for pos in range(1, len(ids) - 1))
    while heap[0][0] != _NONE:
        rank, pos = heapq.heappop(heap)
        if rank == get_rank(pos):
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, _NONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
    return ids[1:-1]
