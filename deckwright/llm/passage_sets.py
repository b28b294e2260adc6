"""Shingle sets for the passages of a text, with prefix filtering and similarity matching.

When shingles are sorted by ascending frequency, the first shingle that two similar sets share falls
within a short prefix of both (Xiao, Wang, Lin and Yu, 2008). Joining on these prefixes therefore
produces no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from deckwright.llm.near_duplicates import SimilarityConfig
from deckwright.llm.ragged import Ragged, lengths_to_offsets
from deckwright.llm.words import odd_multipliers

PASSAGE_BATCH_SIZE = 4096

_PROBE_BATCH_SIZE = 128


class PassageSets:
    """Index of a text's passages, each `width` shingles long and identified by its start position.

    Attributes:
        known: Sorted distinct shingles.
        ids: Index into `known` of the shingle at each position.
        places: Positions at which each known shingle occurs.
        sizes: Number of distinct shingles in each passage.
    """

    def __init__(self, shingles: np.ndarray, width: int, resemblance: SimilarityConfig):
        self.shingles, self.width = shingles, width
        self.resemblance = resemblance
        self.reached = resemblance.reached
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        is_boundary = np.ones(len(shingles) + 1, bool)
        np.not_equal(sorted_shingles[1:], sorted_shingles[:-1], out=is_boundary[1:-1])
        offsets = is_boundary.nonzero()[0]
        ids = is_boundary[:-1].cumsum() - 1
        self.known = sorted_shingles[offsets[:-1]]
        self.ids = np.empty_like(order)
        self.ids[order] = ids
        self.sizes = np.full(max(len(shingles) - width + 1, 0), width)

        if len(self.known) < len(shingles):
            order = np.sort(ids << 32 | order) & 0xFFFFFFFF
            dup_idx = np.flatnonzero(~is_boundary)
            starts = np.maximum(order[dup_idx] - width + 1, 0)
            stops = order[dup_idx - 1] + 1
            self.sizes -= coverage_depth(
                np.minimum(starts, stops), stops, len(shingles)
            )[: len(self.sizes)]
        self.places = Ragged(order, offsets)

    def prefixes(
        self,
        starts: np.ndarray,
        doc_freqs: np.ndarray,
        text_offsets: Sequence[int] = (0,),
    ) -> np.ndarray:
        """Return the prefix-filter rows for the passages at `starts`, which must be sorted.

        A prefix contains every shingle that could be the rarest one shared with a similar passage.
        `doc_freqs` is the document frequency of each known shingle. Each row holds the shingle, the
        set size of its passages, the maximum size of a set that can match them without sharing a
        rarer shingle, and the first and last positions such a set can share. Adjacent passages
        share rows. Multiple texts concatenated at `text_offsets` produce the same rows as they
        would separately.
        """
        starts = self._reachable(starts, doc_freqs > 1)
        if not len(starts):
            return np.zeros((0, 5), np.int64)
        freq_order, ranks = np.argsort(doc_freqs, kind="stable"), np.empty(
            len(doc_freqs), np.int64
        )
        ranks[freq_order] = np.arange(len(doc_freqs))
        ranks, num_unshared = ranks[self.ids], np.count_nonzero(doc_freqs <= 1)
        row_batches = (
            self._prefix_rows(batch, ranks, num_unshared)
            for batch in _batch_by_text(starts, text_offsets)
        )
        rows = np.concatenate([np.zeros((0, 5), np.int64), *row_batches])
        rows[:, 0] = self.known[freq_order[rows[:, 0]]].view(np.int64)
        return rows

    def resembling(self, other: "PassageSets") -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of all matching passages in this text and in `other`.

        Nearly all passages are resolved in linear time: they either share too few shingles with
        the other text or match the passage that their shared shingles align with. Only the
        remainder needs an all-pairs comparison.
        """
        to_other = self._ids_in(other.known)
        to_self = np.full(len(other.known), -1)
        shared_ids = (to_other >= 0).nonzero()[0]
        to_self[to_other[shared_ids]] = shared_ids
        min_size = self.sizes.min(initial=self.width)
        other_starts = other._reachable(
            np.arange(len(other.sizes)), to_self >= 0, min_size
        )
        min_size = other.sizes[other_starts].min(initial=self.width)
        starts = self._reachable(np.arange(len(self.sizes)), to_other >= 0, min_size)
        if not len(starts) or not len(other_starts):
            return starts[:0], other_starts[:0]
        return self._like_any(starts, other, other_starts, to_other), other._like_any(
            other_starts, self, starts, to_self
        )

    def _like_any(
        self,
        starts: np.ndarray,
        other: "PassageSets",
        other_starts: np.ndarray,
        id_map: np.ndarray,
    ) -> np.ndarray:
        """Filter `starts` to the passages similar to any passage of `other` at `other_starts`."""
        is_similar = self._like_counterpart(starts, other, id_map)
        if not is_similar.all():
            is_similar[~is_similar] = self._like_any_in_full(
                starts[~is_similar], other, other_starts
            )
        return starts[is_similar]

    def _like_counterpart(
        self, starts: np.ndarray, other: "PassageSets", id_map: np.ndarray
    ) -> np.ndarray:
        """Return a mask of passages guaranteed to match when aligned on their middle shared shingle.

        The nth occurrence of a shingle maps to its nth occurrence in the other text, falling back
        to the last one.
        """
        ids = self.ids[self.places.values]
        occurrence = np.arange(len(ids)) - self.places.offsets[ids]
        other_ids = id_map[ids]
        idx = np.minimum(
            other.places.offsets[other_ids] + occurrence,
            other.places.offsets[other_ids + 1] - 1,
        )
        targets = np.empty(len(ids), np.int32)
        targets[self.places.values] = np.where(
            other_ids >= 0, other.places.values[idx], -1
        )

        hits = (targets >= 0).nonzero()[0]
        cum_hits = lengths_to_offsets(targets >= 0)
        anchors = hits[(cum_hits[starts] + cum_hits[starts + self.width]) // 2]
        other_starts = np.minimum(
            np.maximum(starts + targets[anchors] - anchors, 0), len(other.sizes) - 1
        )
        # Lower-bound the overlap: positions that map into the aligned passage cannot include more
        # duplicates than this passage contains.
        overlap = self.sizes[starts] - self.width
        for idx in range(0, len(starts), PASSAGE_BATCH_SIZE):
            batch = slice(idx, idx + PASSAGE_BATCH_SIZE)
            offsets = build_passage_matrix(targets, starts[batch], self.width)
            offsets -= other_starts[batch, None].astype(np.int32)
            overlap[batch] += (offsets.view(np.uint32) < self.width).sum(
                axis=1, dtype=np.int32
            )
        return self.reached(
            overlap, self.sizes[starts] + other.sizes[other_starts] - overlap
        )

    def _like_any_in_full(
        self, starts: np.ndarray, other: "PassageSets", other_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of passages at `starts` matching any at `other_starts`, checking all pairs."""
        probe_starts, canonical = (
            self._distinct(starts)
            if len(starts) > _PROBE_BATCH_SIZE
            else (starts, starts)
        )
        target_starts = (
            other._distinct(other_starts)[0]
            if len(probe_starts) > _PROBE_BATCH_SIZE
            else other_starts
        )
        is_similar = np.zeros(len(self.sizes), bool)
        for probes in _iter_batches(probe_starts, _PROBE_BATCH_SIZE):
            is_covered = (
                coverage_depth(probes, probes + self.width, len(self.shingles)) > 0
            )
            vocab = self.known[np.bincount(self.ids[is_covered]).nonzero()[0]]
            columns = other._ids_in(vocab)
            candidates = other._reachable(
                target_starts, columns >= 0, self.sizes[probes].min()
            )
            if not len(candidates):
                continue
            membership = self._members(probes, self._ids_in(vocab), len(vocab))
            for batch in _iter_batches(candidates, PASSAGE_BATCH_SIZE):
                overlap = membership @ other._members(batch, columns, len(vocab)).T
                sizes = other.sizes[batch]
                for size in np.bincount(sizes).nonzero()[0]:
                    max_overlap = overlap[:, sizes == size].max(axis=1).astype(np.int64)
                    is_similar[probes] |= self.reached(
                        max_overlap, self.sizes[probes] + size - max_overlap
                    )
        return is_similar[canonical]

    def _prefix_rows(
        self, starts: np.ndarray, ranks: np.ndarray, num_unshared: int
    ) -> np.ndarray:
        """Build one batch of `prefixes` rows, with frequency ranks in place of shingles.

        The `num_unshared` rarest shingles occur in no other text.
        """
        bits = self.width.bit_length()
        dtype = np.int32 if len(self.known) << bits < 1 << 31 else np.int64
        offsets = np.arange(self.width, dtype=dtype)
        sizes = self.sizes[starts]
        shifted_ranks = ranks[starts[0] : starts[-1] + self.width].astype(dtype) << bits
        packed = build_passage_matrix(shifted_ranks, starts - starts[0], self.width)
        packed |= offsets
        packed.sort(axis=1)

        # A prefix ends where the remaining suffix is too small to reach the threshold.
        max_unions = _max_union_sizes(self.width, self.resemblance)
        min_overlap = max_unions.searchsorted(sizes) + 1
        prefix_len = self.width - min_overlap.min() + 1
        prefix_ranks = np.ascontiguousarray(packed[:, :prefix_len].T) >> bits
        is_first = np.ones(prefix_ranks.shape, bool)
        np.not_equal(prefix_ranks[1:], prefix_ranks[:-1], out=is_first[1:])
        suffix_sizes = (sizes + 1).astype(dtype) - is_first.cumsum(axis=0, dtype=dtype)
        cells = np.flatnonzero(
            is_first
            & (prefix_ranks >= num_unshared)
            & (suffix_sizes >= min_overlap.astype(dtype))
        )
        rank = prefix_ranks.take(cells).astype(np.int64)
        rows = cells - cells // len(starts) * len(starts)
        order = np.argsort(rank * len(starts) + rows)
        cells = cells[order]
        rank = rank[order]
        rows = rows[order]

        positions = np.ascontiguousarray(packed.T) & (1 << bits) - 1
        suffix_size = suffix_sizes.take(cells)
        start = starts[rows]
        size = sizes[rows]
        first = start + _suffix_extrema(np.minimum, positions, prefix_len).take(cells)
        last = start + _suffix_extrema(np.maximum, positions, prefix_len).take(cells)
        max_size = np.minimum(
            max_unions.take(suffix_size - 1) + suffix_size - size, self.width
        )

        is_first = np.arange(len(start)) == 0
        for key in rank, size, max_size == self.width, start - np.arange(len(start)):
            is_first[1:] |= key[1:] != key[:-1]
        run_starts = is_first.nonzero()[0]
        max_size = np.maximum.reduceat(max_size, run_starts)
        last = np.maximum.reduceat(last, run_starts)
        first = np.minimum.reduceat(first, run_starts)
        return np.column_stack(
            [rank[run_starts], size[run_starts], max_size, first, last]
        )

    def _reachable(
        self, starts: np.ndarray, is_shared: np.ndarray, min_size: int = 0
    ) -> np.ndarray:
        """Filter `starts` to the passages with enough shared shingles to reach the threshold.

        `is_shared` is a mask over `known`. The other passage has at least `min_size` distinct
        shingles.
        """
        cum_shared = lengths_to_offsets(is_shared[self.ids])
        sizes = self.sizes[starts]
        max_overlap = np.minimum(
            cum_shared[starts + self.width] - cum_shared[starts], sizes
        )
        return starts[
            self.reached(max_overlap, sizes + np.maximum(min_size - max_overlap, 0))
        ]

    def _distinct(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate passages, returning the first occurrences and the one each start maps to."""
        weights = odd_multipliers(self.width)
        batches = _iter_batches(starts, PASSAGE_BATCH_SIZE)
        fingerprints = [
            build_passage_matrix(self.shingles, batch, self.width) @ weights
            for batch in batches
        ]
        _, first_idx, inverse, _ = np.unique_all(np.concatenate(fingerprints))
        return np.sort(starts[first_idx]), starts[first_idx][inverse]

    def _ids_in(self, vocab: np.ndarray) -> np.ndarray:
        """Map each known shingle to its index in the duplicate-free `vocab`, or -1 if absent."""
        idx = self.known.searchsorted(vocab)
        ids = np.full(len(self.known), -1)
        hits = (self.known.take(idx, mode="clip") == vocab).nonzero()[0]
        ids[idx[hits]] = hits
        return ids

    def _members(
        self, starts: np.ndarray, columns: np.ndarray, num_columns: int
    ) -> np.ndarray:
        """Multi-hot encode each passage, with `columns` mapping known shingles to column indices."""
        column_idx = columns[build_passage_matrix(self.ids, starts, self.width)]
        membership = np.zeros((len(starts), num_columns + 1), np.float32)
        membership.ravel()[
            column_idx + np.arange(1, membership.size + 1, num_columns + 1)[:, None]
        ] = 1
        return membership[:, 1:]


def build_passage_matrix(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one row of `width` consecutive values for each start position."""
    values = np.ascontiguousarray(values)
    shape = len(values) - width + 1, width
    return np.ndarray(shape, values.dtype, values, strides=values.strides * 2)[starts]


def coverage_depth(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals covering each of `size` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


@cache
def _max_union_sizes(width: int, resemblance: SimilarityConfig) -> np.ndarray:
    """Return the maximum union size that meets the threshold for each overlap from 1 to `width`."""
    overlaps = np.arange(1, width + 1)
    union_sizes = np.arange(1, 2 * width)
    return resemblance.reached(overlaps[:, None], union_sizes).sum(axis=1)


def _suffix_extrema(ufunc: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """Return the suffix minimum or maximum, as set by `ufunc`, for the first `length` rows."""
    result = values[:length].copy()
    ufunc.reduce(values[length - 1 :], axis=0, out=result[-1])
    for row in range(length - 2, -1, -1):
        ufunc(result[row], result[row + 1], out=result[row])
    return result


def _iter_batches(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[offset : offset + size] for offset in range(0, len(values), size))


def _batch_by_text(starts: np.ndarray, text_offsets: Sequence[int]) -> list[np.ndarray]:
    """Split `starts` into batches of roughly `PASSAGE_BATCH_SIZE`.

    A text is split only where `_iter_batches` would split it on its own.
    """
    counts = np.diff(starts.searchsorted(text_offsets), append=len(starts))
    boundaries = np.flatnonzero(
        Ragged.of_ranges(0, counts).values % PASSAGE_BATCH_SIZE == 0
    )
    return np.split(
        starts, boundaries[1:][np.diff(boundaries // PASSAGE_BATCH_SIZE) > 0]
    )
