"""A bounded-size Bloom filter, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 32 MB. False positives increase beyond a few million hashes; false negatives never occur.
MAX_BLOCKS = 1 << 22

_BLOCKS_PER_HASH = 4

# A hash sets four bits in one 64-bit block. Its low 24 bits select the bits, the next the block.
_BIT_SHIFTS = (0, 6, 12, 18)
_BLOCK_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: str, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from a column of uniform hashes; `max_blocks` must be a power of two."""
        num_blocks = min(1 << (df.count() * _BLOCKS_PER_HASH).bit_length(), max_blocks)
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        mask = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, pos) for pos in positions),
        )
        block = (
            F.shiftright(hash_col, _BLOCK_SHIFT)
            .bitwiseAND(num_blocks - 1)
            .alias("block")
        )
        populated = df.groupBy(block).agg(F.bit_or(mask).alias("bits")).toArrow()
        blocks = np.zeros(num_blocks, np.int64)
        blocks[populated["block"].to_numpy()] = populated["bits"].to_numpy()
        return cls(blocks)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter, in ascending order."""
        hashes = hashes.view(np.int64)
        blocks = self.blocks[(hashes >> _BLOCK_SHIFT) & (len(self.blocks) - 1)]
        indices = np.flatnonzero(blocks)
        for shift in _BIT_SHIFTS:
            indices = indices[
                (blocks[indices] >> (hashes[indices] >> shift & 63)) & 1 == 1
            ]
        return indices
