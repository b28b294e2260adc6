"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from deckwright.llm.ragged import lengths_to_offsets

# Approximate text size per kernel call, to bound memory use. A single longer text may exceed it.
BATCH_BYTES = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_SUBSTRING_SPANS = 8


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Several copies of a batch and its result are held in memory, all outside the executor's heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_hash(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256, a deduplication key cheap to shuffle."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive batches of about `batch_bytes`, never splitting a text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // batch_bytes)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `kernel` to batches of sanitized, non-null text, giving a column of `return_type`."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_batches, return_type)(sanitize_text(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluated once; inside a lambda, Spark evaluates it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `start`/`end` spans into sorted, disjoint spans.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted)


def covered_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each code point span in `text`; overlapping spans are merged and replaced once.

    `substring` rescans the text per span, so texts with many spans are sliced as character arrays.
    """
    sanitized = sanitize_text(text)

    def apply_replacements(merged_spans: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.length(sanitized))

        def slice_characters(characters: Column) -> Column:
            return F.zip_with(
                starts,
                ends,
                lambda a, b: F.array_join(F.slice(characters, a + 1, b - a), ""),
            )

        substrings = F.zip_with(
            starts, ends, lambda a, b: F.substring(sanitized, a + 1, b - a)
        )
        segments = F.when(
            F.size(merged_spans) <= _MAX_SUBSTRING_SPANS, substrings
        ).otherwise(let(F.split(sanitized, ""), slice_characters))
        return F.array_join(segments, replacement)

    merged_spans = merge_spans(spans).cast("array<struct<start: int, end: int>>")
    return F.when(F.size(spans) > 0, let(merged_spans, apply_replacements)).otherwise(
        text
    )
