"""Substring deduplication: find exact and near-duplicate passages across documents.

For each of a few hash functions, a text's passages are grouped into compact windows by min-hash.
Each window is joined to the earliest window with the same min-hash, so the number of pairs is
linear rather than quadratic in the number of documents containing a passage. Passages are compared
wherever the intervals from enough hash functions overlap for a document pair.

This resolves most duplicates, but the earliest document may be a poor match even when later ones
match each other. All passages with enough shared min-hashes therefore go through an exact
prefix-filter join, with exact duplicates represented by their source. That join compares a passage
with the documents containing its rarest shingles, earliest first, until everything it could share
with them is marked or no candidates remain.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError
from deckwright.llm.columns import (
    sanitize_text,
    covered_length,
    merge_spans,
    replace_spans,
    iter_text_batches,
)
from deckwright.llm.compact_windows import build_compact_windows
from deckwright.llm.near_duplicates import SimilarityConfig
from deckwright.llm.pairs import map_pair_blocks, get_pair_indices, get_node_texts
from deckwright.llm.passage_sets import (
    PASSAGE_BATCH_SIZE,
    PassageSets,
    coverage_depth,
    build_passage_matrix,
)
from deckwright.llm.ragged import (
    Ragged,
    is_in_sorted,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from deckwright.llm.tallies import (
    aggregate_counts_with_inverse,
    map_with_totals,
    aggregate_counts,
)
from deckwright.llm.words import WHITESPACE_TABLE, Words, ngram_hashes, odd_multipliers
from deckwright.operators.joins import materialize_lookup, salted_join, skew_join
from deckwright.operators.ranking import number_rows
from deckwright.operators.reshape import union_by_name
from deckwright.session import materialize

# A window's passages start in [`first`, `stop`); the partner's starts are offset by `shift`.
_INTERVALS_SCHEMA = "array<struct<first: int, stop: int, shift: int>>"
_RANGES_SCHEMA = "array<struct<start: long, end: long>>"
_PREFIXES_SCHEMA = (
    "array<struct<shingle: long, size: long, largest: long, start: long, end: long>>"
)

# Initial number of candidate documents checked per shingle, and its growth factor per iteration.
_INITIAL_SOURCE_LIMIT = 2
_GROWTH_FACTOR = 16

# Verify the initial pairs in rounds so only one round's copies of the texts are on disk at a time.
_NUM_ROUNDS = 2

# Bytes of text per batch, sized so the hashes stay in CPU cache across repeated passes.
_BATCH_BYTES = 1 << 18

# Shingles per batch. NumPy call overhead dominates when texts are processed one at a time.
_BATCH_SHINGLES = 1 << 16


@dataclass(frozen=True)
class PassageSearchConfig:
    """Configuration for duplicate passage detection.

    A passage is `min_words` consecutive words, and is repeated if another text has a similar one.
    Exact duplicates are always found. A near-duplicate is found if it shares `min_shared` of its
    `hashes` min-hashes with the original; at the similarity threshold, the false negative rate is
    at most `miss_rate`. This holds regardless of how many other texts contain fragments or variants
    of the passage.
    """

    min_words: int = 50
    resemblance: SimilarityConfig = SimilarityConfig()
    miss_rate: float = 1e-4
    min_shared: int = 2

    def __post_init__(self):
        if self.width < 1 or self.min_shared < 1:
            raise ConfigurationError(f"{self} can find nothing")
        if not 0 < self.miss_rate < 1:
            raise ConfigurationError(f"{self} needs a miss rate in (0, 1)")

    @property
    def hashes(self) -> int:
        """The minimum number of min-hashes needed to satisfy `miss_rate`."""
        p_match = self.resemblance.threshold

        def miss_probability(n: int) -> float:
            miss_counts = range(self.min_shared)
            return sum(
                math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
                for k in miss_counts
            )

        return next(
            n
            for n in itertools.count(self.min_shared)
            if miss_probability(n) <= self.miss_rate
        )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.resemblance.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame,
    config: PassageSearchConfig = PassageSearchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate every row of `docs` with three columns, replacing any with the same names.

    - `repeated`: code point ranges (end exclusive) that also occur in another document;
    - `redundant`: ranges that occur in an earlier document, meaning one with a smaller id;
    - `source_ids`: ids of the earlier documents in which they were found.

    Ranges begin and end with shared words. Null or short texts have no ranges, and repetition
    within a single text is ignored. Rows with the same id and text count as one document. Different
    texts with the same id are ordered by hash, and null ids sort first.
    """
    content = sanitize_text(text)
    node = F.struct(
        F.col(doc_id).alias("doc_id"),
        F.hash(content).alias("variant"),
        F.octet_length(content).alias("bytes"),
    ).alias("node")
    matches = _find_matches(docs.select(node, content.alias("text")), config)

    match_ranges = _aggregate_match_ranges(
        matches, F.sort_array(F.collect_set("source.doc_id")).alias("source_ids")
    )
    added_columns = match_ranges.columns[1:]
    rows = docs.drop(*added_columns).select(F.struct("*").alias("row"), node)
    return skew_join(rows, materialize_lookup(match_ranges), "node", "left").select(
        "row.*", *(F.coalesce(name, F.array()).alias(name) for name in added_columns)
    )


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageSearchConfig = PassageSearchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run `find_repeated_passages` and remove redundant ranges from each text, keeping all rows."""
    annotated = find_repeated_passages(docs, config, doc_id=doc_id, text=text)
    return annotated.withColumn(
        text, replace_spans(F.col(text), F.col("redundant"), "")
    )


def _find_matches(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return (`node`, `source`, `ranges`) matches from the min-hash and prefix-filter stages."""
    candidates, flagged = _find_candidates(docs, config)
    texts = get_node_texts(
        flagged.select("node").union(candidates.select("partner")), docs
    )
    batches = (
        candidates.filter(F.pmod("family", F.lit(_NUM_ROUNDS)) == i)
        for i in range(_NUM_ROUNDS)
    )
    results = (
        _verify_candidates(batch, texts, config, _compare_windows) for batch in batches
    )
    verified = union_by_name([materialize(batch) for batch in results])
    prefixes = _build_prefixes(_find_unresolved_texts(flagged, verified), texts, config)
    return _add_prefix_matches(verified.drop("settled"), prefixes, texts, config)


def _aggregate_match_ranges(matches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the `repeated` and `redundant` ranges per `node` and compute any `extra_aggs`."""
    span = F.struct("start", "end")
    ranges = matches.select("node", "source", F.inline("ranges"))
    return ranges.groupBy("node").agg(
        merge_spans(F.collect_set(span)).alias("repeated"),
        merge_spans(F.collect_set(F.when(F.col("source").isNotNull(), span))).alias(
            "redundant"
        ),
        *extra_aggs,
    )


def _find_candidates(
    docs: DataFrame, config: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the initial candidate pairs and all possibly repeated passages, both materialized."""
    doc_numbers = materialize(
        number_rows(docs.select("node").distinct(), [], ["node"], "number")
    )

    def count_minhashes(shard: pa.Table) -> np.ndarray:
        return _count_shard_minhashes(shard, config)

    def emit_candidates(shard: pa.Table, origins: np.ndarray) -> pa.Table:
        return _find_shard_candidates(shard, origins, config)

    node_type = docs.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, origin long, intervals {_INTERVALS_SCHEMA}, number long, shared {_RANGES_SCHEMA}"
    numbered = skew_join(docs, materialize_lookup(doc_numbers), "node")
    results = materialize(
        map_with_totals(
            numbered,
            _total_text_bytes(doc_numbers),
            count_minhashes,
            emit_candidates,
            schema,
        )
    )
    partners = doc_numbers.withColumnsRenamed({"node": "partner", "number": "origin"})
    candidates = skew_join(results, partners, "origin").select(
        "node", "partner", "intervals", F.xxhash64("partner").alias("family")
    )
    flagged = results.filter(F.col("origin").isNull()).select(
        "node", "number", "shared"
    )
    return materialize(candidates), materialize(flagged)


def _total_text_bytes(nodes: DataFrame) -> int:
    return nodes.select(F.sum("node.bytes")).first()[0] or 0


def _count_shard_minhashes(shard: pa.Table, config: PassageSearchConfig) -> np.ndarray:
    """Count a shard's texts per min-hash, capped at 2 since we only need to know if it is shared."""
    rows, min_hashes, (centre, _, _) = _shard_windows(shard, config)
    doc_numbers = shard["number"].to_numpy()[rows]
    counts, inverse = aggregate_counts_with_inverse(min_hashes, 0, doc_numbers, centre)
    counts["count"] = 1
    counts["count"][inverse[doc_numbers != counts["text"][inverse]]] = 2
    return counts


def _shard_windows(
    shard: pa.Table, config: PassageSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return the row index, min-hash and positions of every window in a shard's distinct texts."""
    distinct_rows = np.unique(shard["number"].to_numpy(), return_index=True)[1]
    texts = shard["text"].take(distinct_rows).combine_chunks()
    min_hashes, positions = zip(
        *(
            _build_minhash_windows(batch, config)
            for batch in iter_text_batches(texts, _BATCH_BYTES)
        )
    )
    rows = np.repeat(
        distinct_rows, np.concatenate([batch.lengths for batch in min_hashes])
    )
    values = np.concatenate([batch.values for batch in min_hashes])
    return rows, values, np.concatenate(positions, axis=1)


def _build_minhash_windows(
    texts: pa.Array, config: PassageSearchConfig
) -> tuple[Ragged, np.ndarray]:
    """Return the min-hashes of each text's windows, with their centres, starts and stops.

    Adjacent windows with the same min-hash are merged, since a highly repetitive text would
    otherwise have one per word.
    """
    shingles = ngram_hashes(
        Words.of(texts, WHITESPACE_TABLE).hashes, config.resemblance.shingle_words
    )
    rows, min_hashes, positions = [], [], []
    for multiplier in odd_multipliers(config.hashes):
        hashes = shingles.holding(shingles.values * multiplier)
        windows = build_compact_windows(hashes, config.width)
        run_offsets = np.append(
            hashes.at(windows.nodes).run_starts(), len(windows.nodes)
        )
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        merged = hashes.at(windows.nodes[first_idx])
        extents = (
            windows.nodes[first_idx],
            windows.first_starts[first_idx],
            windows.last_starts[last_idx] + 1,
        )
        rows.append(merged.rows)
        min_hashes.append(merged.values)
        positions.append(extents - shingles.offsets[merged.rows])
    order = np.argsort(np.concatenate(rows), kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(np.concatenate(rows), minlength=len(texts))
    )
    positions = np.concatenate(positions, axis=1).take(order, axis=1).astype(np.int32)
    return Ragged(np.concatenate(min_hashes)[order], offsets), positions


def _find_shard_candidates(
    shard: pa.Table, origins: np.ndarray, config: PassageSearchConfig
) -> pa.Table:
    """Build a shard's candidate rows, given the earliest occurrence of each shared min-hash.

    There are two row types:

    - the text's `number` and, in `shared`, the starts of passages that share enough min-hashes
      with other texts;
    - the number of an earlier text that is the `origin` of enough min-hashes, and their
      `intervals`.
    """
    rows, min_hashes, positions = _shard_windows(shard, config)
    hits, origin_idx = _lookup_hashes(min_hashes, origins["key"])
    rows = rows[hits]
    origins = origins.take(origin_idx)
    centre, first, stop = positions.take(hits, axis=1)

    doc_rows, start, end = _find_overlaps(rows, first, stop, config.min_shared)
    doc_rows, lengths = np.unique(doc_rows, return_counts=True)
    shared = to_list_array(
        lengths_to_offsets(lengths), to_struct_array(start=start, end=end)
    )
    flagged = (
        shard.select(["node", "number"]).take(doc_rows).append_column("shared", shared)
    )

    pairs, pair_idx = np.unique(
        origins["text"] * len(shard) + rows, return_inverse=True
    )
    partners, doc_rows = np.divmod(pairs, len(shard))
    is_candidate = np.zeros(len(pairs), bool)
    is_candidate[_find_overlaps(pair_idx, first, stop, config.min_shared)[0]] = True
    is_candidate &= partners != shard["number"].to_numpy()[doc_rows]
    selected = np.flatnonzero(is_candidate[pair_idx])
    selected = selected[np.argsort(pair_idx[selected], kind="stable")]
    intervals = to_struct_array(
        first=first[selected],
        stop=stop[selected],
        shift=(origins["place"] - centre)[selected],
    )
    candidates = {
        "node": shard["node"].take(doc_rows[is_candidate]),
        "origin": partners[is_candidate],
        "intervals": to_list_array(
            lengths_to_offsets(np.bincount(pair_idx)[is_candidate]), intervals
        ),
    }
    return pa.concat_tables([pa.table(candidates), flagged], promote_options="default")


def _lookup_hashes(
    hashes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in `sorted_keys` and return the indices of the matches in both arrays.

    The hashes are sorted first because searching in ascending order is several times faster.
    """
    order = np.argsort(hashes)
    sorted_keys = np.ascontiguousarray(sorted_keys)
    sorted_hashes = hashes[order]
    positions = np.empty_like(order)
    idx = sorted_keys.searchsorted(sorted_hashes)
    positions[order] = np.where(
        sorted_keys.take(idx, mode="clip") == sorted_hashes, idx, -1
    )
    hits = np.flatnonzero(positions >= 0)
    return hits, positions[hits]


def _find_overlaps(
    groups: np.ndarray, first: np.ndarray, stop: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group, start, end) for each maximal range covered by at least `min_depth` intervals.

    With each group's starts and stops sorted independently, such a range runs from each start to
    the stop `min_depth - 1` positions earlier.
    """
    starts = np.sort(groups << 32 | first)[min_depth - 1 :]
    ends = np.sort(groups << 32 | stop)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return *np.divmod(starts[is_gap[:-1]], 1 << 32), ends[is_gap[1:]] % (1 << 32)


class _ShingledTexts:
    """Tokenized texts, with one row of `shingles` per text and the byte offsets of each word."""

    def __init__(self, texts: pa.Array, config: PassageSearchConfig):
        self.raw = Ragged.of_bytes(texts)
        self.search = config
        batches, byte_offset = [], 0
        for batch in iter_text_batches(texts, _BATCH_BYTES):
            words = Words.of(batch, WHITESPACE_TABLE)
            shingles = ngram_hashes(words.hashes, config.resemblance.shingle_words)
            bounds = (
                offsets.astype(np.int32) + byte_offset
                for offsets in (words.starts, words.ends)
            )
            batches.append(
                (shingles.values, shingles.lengths, words.hashes.lengths, *bounds)
            )
            byte_offset += len(words.folded)
        shingles, lengths, words, self.starts, self.ends = map(
            np.concatenate, zip(*batches)
        )
        self.shingles = Ragged(shingles, lengths_to_offsets(lengths))
        self.first_words = lengths_to_offsets(words)

    @cached_property
    def inner_bytes(self) -> np.ndarray:
        """The offsets of UTF-8 continuation bytes."""
        return np.flatnonzero(self.raw.values & 0xC0 == 0x80)

    @cached_property
    def passages(self) -> list[PassageSets]:
        width = self.search.width
        resemblance = self.search.resemblance
        return [PassageSets(shingles, width, resemblance) for shingles in self.shingles]

    @cached_property
    def repeats(self) -> np.ndarray:
        """The sorted positions of shingles that occur more than once within the same text."""
        is_repeated = np.zeros(len(self.shingles.values), bool)
        for batch in _iter_batch_slices(self.shingles.lengths):
            shingles = self.apart(np.arange(batch.start, batch.stop)).values
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            positions = order + self.shingles.offsets[batch.start]
            dup_idx = np.flatnonzero(sorted_shingles[1:] == sorted_shingles[:-1])
            is_repeated[positions[dup_idx]] = is_repeated[positions[dup_idx + 1]] = True
        return is_repeated.nonzero()[0]

    def apart(self, rows: np.ndarray) -> Ragged:
        """Return the shingles of `rows`, salted by index in `rows` to prevent cross-row matches."""
        starts = self.shingles.offsets[rows]
        stops = self.shingles.offsets[rows + 1]
        positions = Ragged.of_ranges(starts, stops - starts)
        salts = odd_multipliers(len(rows)).repeat(positions.lengths)
        return positions.holding(self.shingles.values[positions.values] + salts)

    def ranges(
        self, rows: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Convert shingle ranges [`first`, `last`] in `rows` to a matrix of code point ranges."""
        word_offsets = self.first_words[rows]
        shingle_words = self.search.resemblance.shingle_words
        starts = self.starts[word_offsets + first]
        ends = self.ends[word_offsets + last + shingle_words - 1]
        bounds = np.column_stack([self.raw.offsets[rows], starts, ends])
        bounds -= self.inner_bytes.searchsorted(bounds)
        return bounds[:, 1:] - bounds[:, :1]


class _TextPairs:
    """Pairs of a `later` (left) and an `earlier` (right) row of `texts`.

    `ours` and `theirs` hold the left and right shingles, with one row per pair. Shingles are salted
    so that they never match across pairs.
    """

    def __init__(self, texts: _ShingledTexts, later: np.ndarray, earlier: np.ndarray):
        self.texts = texts
        self.later = later
        self.earlier = earlier
        self.ours = texts.apart(later)
        self.theirs = texts.apart(earlier)

    def matching_ranges(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> tuple[Ragged, Ragged]:
        """Convert the starts of matching passages to code point ranges in both texts."""
        width = self.texts.search.width
        left_ranges = _covered_ranges(self.ours, left_starts, width)
        right_ranges = _covered_ranges(self.theirs, right_starts, width)
        left = self.ours.at(_ranges_to_positions(left_ranges))
        right = self.theirs.at(_ranges_to_positions(right_ranges))
        return (
            self._trimmed(self.later, self.ours, left_ranges, np.sort(right.values)),
            self._trimmed(
                self.earlier, self.theirs, right_ranges, np.sort(left.values)
            ),
        )

    def _trimmed(
        self,
        rows: np.ndarray,
        shingles: Ragged,
        matched: Ragged,
        other_shingles: np.ndarray,
    ) -> Ragged:
        """Trim ranges to their first and last shared shingles, dropping any shorter than a passage.

        Each range begins and ends with a matched passage, so only those two need to be searched.
        """
        width, first, stop = self.texts.search.width, *matched.values.T
        leading = build_passage_matrix(shingles.values, first, width)
        trailing = build_passage_matrix(shingles.values, stop - width, width)[:, ::-1]
        first = first + is_in_sorted(leading, other_shingles).argmax(axis=1)
        last = stop - 1 - is_in_sorted(trailing, other_shingles).argmax(axis=1)
        valid_idx = np.flatnonzero(last - first + 1 >= width)
        pair_idx = matched.rows[valid_idx]
        first = first[valid_idx] - shingles.offsets[pair_idx]
        last = last[valid_idx] - shingles.offsets[pair_idx]
        return matched.at(valid_idx).holding(
            self.texts.ranges(rows[pair_idx], first, last)
        )


# Sorted starts of the left matches, the right matches, and the resolved left passages.
_Match = tuple[np.ndarray, np.ndarray, np.ndarray]
_Comparison = Callable[[_TextPairs, pa.Array], _Match]


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    config: PassageSearchConfig,
    compare: _Comparison,
) -> DataFrame:
    """Verify candidate pairs and return the matching `ranges` for both texts of each pair.

    The later text's row has the earlier text as its `source`. `settled` lists the starts of
    passages resolved as exact duplicates of that source.
    """

    def verify_block(block: pa.Table) -> pa.Table:
        return pa.concat_tables(_block_matches(block, config, compare))

    node_type = texts.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, source {node_type}, ranges {_RANGES_SCHEMA}, settled {_RANGES_SCHEMA}"
    return map_pair_blocks(candidates, texts, verify_block, schema).filter(
        F.size("ranges") > 0
    )


def _block_matches(
    block: pa.Table, config: PassageSearchConfig, compare: _Comparison
) -> Iterator[pa.Table]:
    texts = _ShingledTexts(block["text"].combine_chunks(), config)
    nodes = block["node"].combine_chunks()
    pair_rows = np.array(get_pair_indices(block))
    details = block["pairs"].combine_chunks().flatten()

    def build_table(
        rows: np.ndarray, sources: pa.Array, *range_columns: Ragged
    ) -> pa.Table:
        lists = (_as_lists(ranges, "start", "end") for ranges in range_columns)
        columns = [nodes.take(rows), nodes.take(sources), *lists]
        return pa.table(columns, ["node", "source", "ranges", "settled"])

    for batch in _iter_batch_slices(texts.shingles.lengths[pair_rows].sum(axis=1)):
        pairs = _TextPairs(texts, *pair_rows[batch].T)
        left_starts, right_starts, exact_starts = compare(pairs, details[batch])
        left_ranges, right_ranges = pairs.matching_ranges(left_starts, right_starts)
        resolved = _covered_ranges(pairs.ours, exact_starts, 1)
        resolved = resolved.holding(
            resolved.values - pairs.ours.offsets[resolved.rows, None]
        )
        yield build_table(pairs.later, pa.array(pairs.earlier), left_ranges, resolved)
        yield build_table(
            pairs.earlier,
            pa.nulls(len(right_ranges), pa.int64()),
            right_ranges,
            resolved.at(exact_starts[:0]),
        )


def _compare_windows(pairs: _TextPairs, details: pa.Array) -> _Match:
    """Compare the passages aligned by each pair's shared windows. Exact duplicates match in full."""
    left = pairs.ours
    right = pairs.theirs
    texts = pairs.texts
    config = pairs.texts.search
    is_duplicate = np.array(list(map(np.array_equal, left, right)))
    counts = (left.lengths - config.width + 1) * is_duplicate
    duplicates, originals = (
        Ragged.of_ranges(side.offsets[:-1], counts) for side in (left, right)
    )

    intervals = _as_matrices(details.field("intervals"))
    pair_idx, left_starts, right_starts = _align_passages(
        pairs, intervals.at(np.flatnonzero(~is_duplicate[intervals.rows]))
    )
    is_similar, is_equal = _compare_passages(
        left.values, left_starts, right.values, right_starts, config
    )

    # Leave a passage unresolved if the earlier text repeats any of it, so both occurrences get marked.
    offset_deltas = texts.shingles.offsets[pairs.earlier] - right.offsets[:-1]
    positions = right_starts[is_equal] + offset_deltas[pair_idx[is_equal]]
    count_repeats_before = texts.repeats.searchsorted
    resolved = left_starts[is_equal][
        count_repeats_before(positions + config.width)
        == count_repeats_before(positions)
    ]
    results = (
        (left_starts[is_similar], duplicates.values),
        (right_starts[is_similar], originals.values),
        (resolved, duplicates.values),
    )
    return tuple(np.sort(np.concatenate(starts)) for starts in results)


def _compare_in_full(pairs: _TextPairs, details: pa.Array) -> _Match:
    """Compare every passage of one text with every passage of the other."""
    passages = pairs.texts.passages
    left_starts = []
    right_starts = []
    for pair_idx, (later, earlier) in enumerate(zip(pairs.later, pairs.earlier)):
        left_matches, right_matches = passages[later].resembling(passages[earlier])
        left_starts.append(left_matches + pairs.ours.offsets[pair_idx])
        right_starts.append(right_matches + pairs.theirs.offsets[pair_idx])
    return (
        np.concatenate(left_starts),
        np.concatenate(right_starts),
        np.zeros(0, np.int64),
    )


def _align_passages(
    pairs: _TextPairs, intervals: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair index and both starts for passages in enough of their pair's `intervals`."""
    left = pairs.ours
    right = pairs.theirs
    config = pairs.texts.search
    first, stop, shift = intervals.values.astype(np.int64).T
    first, stop = (first, stop) + left.offsets[intervals.rows]
    is_shared = coverage_depth(first, stop, len(left.values)) >= config.min_shared
    shift, first, stop = _find_overlaps(shift, first, stop, 1)
    left_starts = Ragged.of_ranges(first, stop - first).values
    is_candidate = is_shared[left_starts]
    left_starts = left_starts[is_candidate]
    shift = shift.repeat(stop - first)[is_candidate]
    pair_idx = left.rows[left_starts]
    right_starts = np.clip(
        left_starts - left.offsets[pair_idx] + shift,
        0,
        right.lengths[pair_idx] - config.width,
    )
    return pair_idx, left_starts, right_starts + right.offsets[pair_idx]


def _compare_passages(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Compare aligned passages and return two masks: similar pairs and identical pairs."""
    is_similar, is_equal = masks = np.zeros((2, len(left_starts)), bool)
    width = config.width
    meets_threshold = config.resemblance.reached
    for offset in range(0, len(left_starts), PASSAGE_BATCH_SIZE):
        batch = slice(offset, offset + PASSAGE_BATCH_SIZE)
        distances = _changes(
            left, left_starts[batch], right, right_starts[batch], width
        )
        is_similar[batch] = is_equal[batch] = distances == 0

        # Each mismatch removes at most one shingle from the overlap and adds at most one to the union.
        near_exact = np.flatnonzero(
            (distances > 0) & meets_threshold(width - distances, width + distances)
        )
        sizes = _count_distinct_per_row(
            build_passage_matrix(left, left_starts[offset + near_exact], width)
        )
        is_similar[offset + near_exact] = meets_threshold(
            sizes - distances[near_exact], sizes + distances[near_exact]
        )

        remaining = offset + np.flatnonzero(~is_similar[batch])
        sides = build_passage_matrix(
            left, left_starts[remaining], width
        ), build_passage_matrix(right, right_starts[remaining], width)
        union_sizes = _count_distinct_per_row(np.concatenate(sides, axis=1))
        candidates = np.flatnonzero(
            meets_threshold(2 * width - union_sizes, union_sizes)
        )
        overlap = (
            sum(_count_distinct_per_row(side[candidates]) for side in sides)
            - union_sizes[candidates]
        )
        is_similar[remaining[candidates]] = meets_threshold(
            overlap, union_sizes[candidates]
        )
    return masks


def _changes(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the Hamming distance between the passages at `left_starts` and `right_starts`.

    Passages that are consecutive in both texts form a run, whose positions are compared only once.
    """
    is_gap = np.ones(len(left_starts) + 1, bool)
    is_gap[1:-1] = (np.diff(left_starts) != 1) | (np.diff(right_starts) != 1)
    run_offsets = is_gap.nonzero()[0]
    run_starts = run_offsets[:-1]
    counts = np.diff(run_offsets)
    left_idx, right_idx = (
        Ragged.of_ranges(side[run_starts], counts + width - 1)
        for side in (left_starts, right_starts)
    )
    cum_mismatches = lengths_to_offsets(
        left[left_idx.values] != right[right_idx.values]
    )
    starts = Ragged.of_ranges(left_idx.offsets[:-1], counts).values
    return cum_mismatches[starts + width] - cum_mismatches[starts]


def _find_unresolved_texts(flagged: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the texts whose `shared` passages are not all `settled` (represented by a source)."""
    resolved = verified.filter(F.size("settled") > 0).groupBy("node")
    resolved = resolved.agg(F.flatten(F.collect_list("settled")).alias("settled"))
    return (
        flagged.join(resolved, "node", "left")
        .withColumn("settled", merge_spans(F.coalesce("settled", F.array())))
        .filter(covered_length(F.col("settled")) < covered_length(F.col("shared")))
    )


def _build_prefixes(
    unresolved: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return (`node`, `number`, `prefixes`) for unresolved passages, with ranges in code points."""

    def count_shingles(shard: pa.Table) -> np.ndarray:
        return _count_shard_shingles(shard, config)

    def emit_prefixes(shard: pa.Table, totals: np.ndarray) -> pa.Table:
        return _shard_prefixes(shard, totals, config)

    unresolved = materialize_lookup(unresolved)
    node_type = texts.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, number long, prefixes {_PREFIXES_SCHEMA}"
    unresolved_texts = texts.join(unresolved, "node")
    prefixes = map_with_totals(
        unresolved_texts,
        _total_text_bytes(unresolved),
        count_shingles,
        emit_prefixes,
        schema,
    )
    return materialize(prefixes.filter(F.size("prefixes") > 0))


def _find_unresolved_passages(
    shard: pa.Table, config: PassageSearchConfig
) -> tuple[_ShingledTexts, np.ndarray]:
    """Return a shard's shingled texts and a mask of the positions where unresolved passages start."""
    texts = _ShingledTexts(shard["text"].combine_chunks(), config)
    is_unresolved = np.zeros(len(texts.shingles.values), bool)
    for name in "shared", "settled":
        ranges = _as_matrices(shard[name].combine_chunks())
        ranges = ranges.holding(
            ranges.values + texts.shingles.offsets[ranges.rows, None]
        )
        is_unresolved[_ranges_to_positions(ranges)] = name == "shared"
    return texts, is_unresolved


def _count_shard_shingles(shard: pa.Table, config: PassageSearchConfig) -> np.ndarray:
    """Compute the document frequency of each shingle in a shard's unresolved passages."""
    texts, is_unresolved = _find_unresolved_passages(shard, config)
    positions = _ranges_to_positions(
        _covered_ranges(texts.shingles, is_unresolved.nonzero()[0], config.width)
    )
    return aggregate_counts(
        *np.unique_counts(texts.shingles.at(positions).distinct().values)
    )


def _shard_prefixes(
    shard: pa.Table, totals: np.ndarray, config: PassageSearchConfig
) -> pa.Table:
    """Build the prefixes for a shard's texts, given the document frequencies of shared shingles.

    Unresolved ranges are concatenated. The last position of each is repeated as padding so that
    passages from separate ranges do not become adjacent.
    """
    texts, is_unresolved = _find_unresolved_passages(shard, config)
    ranges = _covered_ranges(texts.shingles, is_unresolved.nonzero()[0], config.width)
    first, stop = ranges.values.T
    padded = Ragged.of_ranges(first, stop - first + 1)
    positions = padded.values
    text_offsets = padded.offsets[ranges.offsets]
    positions[padded.lasts] -= 1
    shingles = texts.shingles.values[positions]
    is_unresolved = is_unresolved[positions]
    is_unresolved[padded.lasts] = False
    hits, total_idx = _lookup_hashes(shingles, totals["key"])
    counts = np.ones(len(shingles), np.int64)
    counts[hits] = totals["count"][total_idx]

    row_batches = []
    for batch in _iter_batch_slices(np.diff(text_offsets)):
        span = slice(text_offsets[batch.start], text_offsets[batch.stop])
        passages = PassageSets(shingles[span], config.width, config.resemblance)
        doc_freqs = np.empty(len(passages.known), np.int64)
        doc_freqs[passages.ids] = counts[span]
        rows = passages.prefixes(
            is_unresolved[span].nonzero()[0],
            doc_freqs,
            text_offsets[batch] - span.start,
        )
        rows[:, 3:] = positions[span][rows[:, 3:]]
        row_batches.append(rows[np.argsort(rows[:, 3])])
    rows = np.concatenate(row_batches)
    prefixes = Ragged(rows, rows[:, 3].searchsorted(texts.shingles.offsets))
    first, last = rows[:, 3:].T - texts.shingles.offsets[prefixes.rows]
    rows[:, 3:] = texts.ranges(prefixes.rows, first, last)
    lists = _as_lists(prefixes, "shingle", "size", "largest", "start", "end")
    return shard.select(["node", "number"]).append_column("prefixes", lists)


def _add_prefix_matches(
    matches: DataFrame,
    prefixes: DataFrame,
    texts: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Extend `matches` by joining each unresolved prefix to the texts that contain its shingle.

    Postings are bucketed by shingle and sizes into the join key `kind`, so incompatible sizes are
    never paired. They are checked in growing batches, which lets a matched probe skip the rest of
    a large bucket. Texts are ordered by number because Spark would sort all rows to compute the
    minimum of a struct.
    """
    node, number = F.col("node"), F.col("number")
    postings = prefixes.select(
        node.alias("partner"), number.alias("holder"), F.inline("prefixes")
    )
    min_max_aggs = F.min("holder").alias("earliest"), F.max("holder").alias("latest")
    bucket_key = F.xxhash64("shingle", "size", "largest").alias("kind")
    buckets = postings.groupBy("shingle", "size", "largest").agg(*min_max_aggs)
    size_filter = (F.col("own_size") <= F.col("largest")) & (
        F.col("size") <= F.col("own_largest")
    )
    has_candidates = (F.col("earliest") < number) | (
        F.col("unmarked") & (F.col("latest") > number)
    )
    columns = "node", "number", "kind", "start", "end", "unmarked"
    known_matches = _get_node_matches(prefixes, matches)
    probes = _get_unresolved_prefixes(prefixes, known_matches)
    probes = probes.withColumnsRenamed({"size": "own_size", "largest": "own_largest"})
    probes = skew_join(probes, buckets, "shingle").filter(size_filter & has_candidates)
    probes = materialize(probes.select("*", bucket_key).select(*columns))

    probe_keys = materialize_lookup(probes.select("kind").distinct())
    postings = skew_join(
        postings.select(bucket_key, "partner", "holder"),
        probe_keys,
        "kind",
        "left_semi",
    )
    postings = materialize(number_rows(postings.distinct(), ["kind"], ["holder"]))
    ordered_pair = F.greatest("node", "partner").alias("node"), F.least(
        "node", "partner"
    ).alias("partner")
    compared_pairs = probes.select("node", node.alias("partner")).limit(0)
    source_limit = _INITIAL_SOURCE_LIMIT
    while not probes.isEmpty():
        batch = postings.filter(F.col("place") <= source_limit).select(
            "kind", "partner"
        )
        pairs = materialize(
            salted_join(probes.select("node", "kind", "unmarked"), batch, ["kind"])
            .filter(
                (F.col("partner") < node)
                | (F.col("unmarked") & (F.col("partner") > node))
            )
            .select(*ordered_pair)
            .distinct()
            .join(compared_pairs, ["node", "partner"], "left_anti")
            .withColumn("family", F.xxhash64("partner"))
        )
        compared_pairs = compared_pairs.union(pairs.drop("family"))
        pair_nodes = materialize_lookup(
            pairs.select("node").union(pairs.select("partner")).distinct()
        )
        pair_texts = skew_join(texts, pair_nodes, "node", "left_semi")
        new_matches = materialize(
            _verify_candidates(pairs, pair_texts, config, _compare_in_full).drop(
                "settled"
            )
        )
        matches = matches.union(new_matches)
        known_matches = _get_node_matches(probes, known_matches.union(new_matches))
        postings = postings.filter(F.col("place") > source_limit)
        remaining_buckets = postings.groupBy("kind").agg(*min_max_aggs)
        probes = probes.withColumn(
            "prefixes", F.array(F.struct("kind", "start", "end"))
        )
        probes = skew_join(
            _get_unresolved_prefixes(probes, known_matches), remaining_buckets, "kind"
        )
        probes = materialize(probes.filter(has_candidates).select(*columns))
        source_limit *= _GROWTH_FACTOR
    return matches


def _get_node_matches(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Filter `matches` to `nodes` and materialize the result to avoid rescanning other matches."""
    return materialize(
        skew_join(matches, nodes.select("node").distinct(), "node", "left_semi")
    )


def _get_unresolved_prefixes(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per prefix that is not yet fully covered by a `redundant` range.

    `unmarked` is true if no `repeated` range covers the prefix either.
    """

    def is_uncovered(name: str, prefix: Column) -> Column:
        start, end = prefix["start"], prefix["end"]
        is_covered = F.exists(
            name, lambda span: (span["start"] <= start) & (end <= span["end"])
        )
        return ~is_covered.eqNullSafe(True)

    unresolved = F.filter("prefixes", lambda prefix: is_uncovered("redundant", prefix))
    unresolved = F.transform(
        unresolved,
        lambda prefix: prefix.withField("unmarked", is_uncovered("repeated", prefix)),
    )
    annotated = skew_join(
        texts, materialize_lookup(_aggregate_match_ranges(matches)), "node", "left"
    )
    return annotated.select("node", "number", F.inline(unresolved))


def _iter_batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices whose `sizes` sum to roughly `_BATCH_SHINGLES`, without splitting any item."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // _BATCH_SHINGLES)) + 1
    )
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def _covered_ranges(rows: Ragged, starts: np.ndarray, width: int) -> Ragged:
    """Merge the intervals of length `width` at the sorted `starts` into half-open ranges per row."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = np.diff(starts) > width
    is_gap[starts.searchsorted(rows.offsets)] = True
    first = starts[is_gap[:-1]]
    stop = starts[is_gap[1:]] + width
    return Ragged(np.column_stack([first, stop]), first.searchsorted(rows.offsets))


def _ranges_to_positions(ranges: Ragged) -> np.ndarray:
    first, stop = ranges.values.T
    return Ragged.of_ranges(first, stop - first).values


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)


def _as_matrices(lists: pa.Array) -> Ragged:
    """Convert Arrow lists of integer structs to matrices with one column per field."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    return Ragged(
        np.column_stack(fields), lengths_to_offsets(lists.value_lengths().to_numpy())
    )


def _as_lists(matrices: Ragged, *names: str) -> pa.Array:
    return to_list_array(
        matrices.offsets, to_struct_array(**dict(zip(names, matrices.values.T)))
    )
