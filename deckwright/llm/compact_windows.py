"""Compact windows: all passages of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree over a text's token hashes, every node is the minimum of its subtree. All
passages that lie within the subtree and contain the node therefore share a min-hash, and one
window represents them all. Only nodes whose subtree spans at least one passage are needed; there
are about `2 / width` such nodes per token.
"""

from dataclasses import dataclass

import numpy as np

from deckwright.llm.ragged import Ragged

_POSITION_MASK = np.uint64((1 << 32) - 1)
_NO_PASSAGE = np.uint64((1 << 64) - 1)


@dataclass(frozen=True)
class CompactWindows:
    """Each window's node and range of passage starts, as indices into the flattened tokens.

    The node's subtree extends from `first_start` to the end of the passage at `last_start`.
    """

    nodes: np.ndarray
    first_starts: np.ndarray
    last_starts: np.ndarray


def build_compact_windows(hashes: Ragged, width: int) -> CompactWindows:
    """Return, in order, each row's Cartesian tree nodes whose subtrees span `width` tokens or more.

    Tokens are ordered by the upper 32 bits of their hash, then by position. A passage's node is
    the lowest common ancestor of its endpoints. These are computed for all passages at once by
    doubling a sliding minimum, so a degenerate tree costs no more than a balanced one.
    """
    minima = hashes.values & ~_POSITION_MASK
    scratch = np.arange(len(minima), dtype=np.uint64)
    minima |= scratch
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        np.minimum(minima[:-step], minima[step:], out=scratch[:-step])
        minima, scratch = scratch, minima
        current_width += step

    tail_lengths = np.minimum(hashes.lengths, width - 1)
    minima[Ragged.of_ranges(hashes.offsets[1:] - tail_lengths, tail_lengths).values] = (
        _NO_PASSAGE
    )
    run_offsets = np.append(hashes.holding(minima).run_starts(), len(minima))
    ancestors = minima[run_offsets[:-1]]
    valid_runs = np.flatnonzero(ancestors != _NO_PASSAGE)
    nodes = (ancestors[valid_runs] & _POSITION_MASK).view(np.int64)
    return CompactWindows(
        nodes, run_offsets[valid_runs], run_offsets[valid_runs + 1] - 1
    )
