"""Reversible chat template formatting with a loss mask, using columnar byte assembly.

A batch of conversations is held as columns of segments: markers, roles and texts. Prefix sums of
their lengths give the offsets, and each column is scattered into one preallocated Arrow buffer.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError
from deckwright.llm.columns import sanitize_text, iter_text_batches
from deckwright.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import add_running_total

PART_BYTES = 1 << 20

_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, `separator`, text and `closing`.

    In roles and texts, `escape` is doubled, then inserted after the first character of any marker
    or `reserved` string. This prevents message content from injecting a fake turn.
    """

    opening: str = "<s>[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]")
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ConfigurationError(
                "Control strings need two characters, and not the escape"
            )
        for first, second in product(self.controls[:3], repeat=2):
            if any(first.endswith(second[:length]) for length in range(1, len(second))):
                raise ConfigurationError(
                    f"The markers {first} and {second} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escaped(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, self.escape, self.escape * 2)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + self.escape + control[1:]
            )
        return texts

    def unescaped(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding the original role and text of each turn."""
        pattern = "(.*?)".join(
            map(re.escape, (self.opening, self.separator, self.closing))
        )
        for role, text in re.findall(pattern, formatted, flags=re.DOTALL):
            yield self.unescaped(role), self.unescaped(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format individual turns into rows of `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Loss spans cover
    the texts of the template's loss roles, as end-exclusive code point offsets.

    Each conversation is one row (part 0) unless it exceeds `part_bytes`. Larger ones are split at
    turn boundaries so no task holds one in full; concatenating the parts in order gives the text.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept.
    """
    role = sanitize_text("role").alias("role")
    text = sanitize_text("text").alias("text")
    parts = _assign_parts(turns.select("conv_id", "turn", role, text), part_bytes)
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")

    def render_batch(conversations: pa.Array) -> pa.Array:
        return _render_conversations(conversations, template)

    return (
        parts.groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
        .withColumn("formatted", F.arrow_udf(render_batch, _FORMATTED_SCHEMA)("turns"))
        .select("conv_id", "part", "n_turns", "formatted.*")
    )


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part`: the turn's byte offset in its conversation, floor-divided by `part_bytes`."""
    turn_bytes = (F.octet_length("role") + F.octet_length("text") + 1).cast("long")
    # Wrap the id in a struct to make the join key null-safe.
    keyed = turns.withColumn("key", F.struct("conv_id"))
    totals = keyed.groupBy("key").agg(F.sum(turn_bytes).alias("bytes"))
    oversized_keys = materialize_lookup(
        totals.filter(F.col("bytes") > part_bytes).select("key")
    )

    sort_keys = [F.col("turn").asc_nulls_last(), "role", "text"]
    multi_part = skew_join(keyed, oversized_keys, "key", "left_semi")
    multi_part = add_running_total(multi_part, ["key"], sort_keys, turn_bytes, "end")
    multi_part = multi_part.withColumn(
        "part", F.floor((F.col("end") - turn_bytes) / part_bytes)
    ).drop("end")
    single_part = skew_join(keyed, oversized_keys, "key", "left_anti")
    return single_part.withColumn("part", F.lit(0).cast("long")).unionByName(multi_part)


def _render_conversations(conversations: pa.Array, template: ChatTemplate) -> pa.Array:
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles = turns.field("role")
    texts = turns.field("text")
    columns = {
        "opening": pa.repeat(template.opening, len(turns)),
        "role": template.escaped(roles),
        "separator": pa.repeat(template.separator, len(turns)),
        "text": template.escaped(texts),
        "closing": pa.repeat(template.closing, len(turns)),
    }
    segments_per_turn = len(columns)

    def compute_offsets(length_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_fn(column) for column in columns.values()]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for index, column in enumerate(columns.values()):
        _scatter(
            column,
            byte_offsets[index::segments_per_turn],
            np.frombuffer(buffer, np.uint8),
        )
    offsets_buffer = pa.py_buffer(byte_offsets[turn_offsets * segments_per_turn])
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), offsets_buffer, buffer
    )

    char_offsets = compute_offsets(pc.utf8_length)
    loss_turns = np.flatnonzero(
        pc.is_in(roles, pa.array(template.loss_roles, pa.string()))
    )
    text_segments = np.arange(len(turns)) * segments_per_turn + list(columns).index(
        "text"
    )
    loss_segments = Ragged(text_segments, turn_offsets).at(loss_turns)
    row_starts = char_offsets[turn_offsets[loss_segments.rows] * segments_per_turn]
    spans = to_struct_array(
        start=char_offsets[loss_segments.values] - row_starts,
        end=char_offsets[loss_segments.values + 1] - row_starts,
    )
    return to_struct_array(
        text=formatted.cast(pa.string()),
        loss_spans=to_list_array(loss_segments.offsets, spans),
    )


def _scatter(segments: pa.Array, dest_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy segments to their offsets in batches, since indices take more memory than the data."""
    for batch in map(Ragged.of_bytes, iter_text_batches(segments)):
        output[Ragged.of_ranges(dest_offsets[: len(batch)], batch.lengths).values] = (
            batch.values
        )
        dest_offsets = dest_offsets[len(batch) :]
