"""Benchmark decontamination using a set-similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles, sorted by ascending document frequency. A
passage missing at most `slack` of them must contain one of the first `slack + 1`, so only that
prefix is joined with the documents. Length and position filters then narrow down where the window
can start. Hashes only generate candidates; every match is verified against the actual words.

The corpus is scanned twice and never shuffled: a Bloom filter, whose size is bounded regardless of
the benchmark size, lets only candidate shingles reach the joins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError
from deckwright.llm.bloom import BloomFilter
from deckwright.llm.columns import covered_length, map_texts, merge_spans, text_hash
from deckwright.llm.ragged import Ragged, to_list_array, to_struct_array, to_arrow
from deckwright.llm.words import PUNCTUATION_TABLE, Words, ngram_hashes
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.session import materialize

_WINDOWS_SCHEMA = "array<struct<words: array<string>, shingles: array<long>>>"
_PROBE_SCHEMA = (
    "struct<n_words: long, probes: array<struct<"
    "shingle: long, position: long, context_start: long, context: array<string>>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item against a document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a
    passage of the same length that contains at least a `containment` fraction of its shingles, each
    shifted by no more positions than the number of shingles allowed to be missing. A containment of
    1 therefore requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ConfigurationError(f"{self} can match nothing")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the benchmark matches for each row of `docs`. `benchmark` needs `item_id` and `text`.

    The output columns are `doc_id`, `n_words`, `spans` (merged word ranges of matching windows,
    zero-based and end-exclusive), `n_hit` (their word count) and the sorted distinct `item_ids`.

    Null text is treated as empty in both inputs. Duplicate rows and ids are evaluated independently.
    An item with a null id contributes to `spans` but not to `item_ids`. Other columns are ignored.
    """
    probed_docs, matches = _search(docs.select(doc_id, text), benchmark, config)
    matches_by_key = matches.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        skew_join(probed_docs.drop("probes"), matches_by_key, "key", "left")
        .withColumn("spans", merge_spans(F.coalesce("ranges", F.array())))
        .select(
            "doc_id",
            "n_words",
            "spans",
            covered_length(F.col("spans")).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` that match any window of `benchmark`, leaving the rest unchanged."""
    _, matches = _search(docs.select(F.lit(0), text), benchmark, config)
    contaminated_keys = materialize_lookup(matches.select("key").distinct())
    keyed_docs = docs.select(F.struct("*").alias("row"), text_hash(text).alias("key"))
    return skew_join(keyed_docs, contaminated_keys, "key", "left_anti").select("row.*")


def _search(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents keyed by text hash, and the verified matches in each distinct text."""
    docs = docs.toDF("doc_id", "text")
    windows = map_texts(
        "text", lambda texts: _extract_windows(texts, config), _WINDOWS_SCHEMA
    )
    shingles = materialize(
        benchmark.select("item_id", F.inline(windows))
        .distinct()
        .select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
        .withColumn("width", F.least(F.size("words"), F.lit(config.shingle_words)))
    )
    widths = shingles.agg(F.collect_set("width")).first()[0] or [config.shingle_words]
    frequencies = _count_document_frequencies(
        docs, BloomFilter.of(shingles, "shingle"), widths
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, frequencies, config.containment)
    )

    bloom = BloomFilter.of(prefixes, "shingle")
    probe_col = map_texts(
        "text", lambda texts: _probe(texts, bloom, widths, config), _PROBE_SCHEMA
    )
    scanned_docs = docs.select(
        "doc_id", text_hash("text").alias("key"), probe_col.alias("found")
    )
    probed_docs = materialize(scanned_docs.select("doc_id", "key", "found.*"))
    probes = (
        probed_docs.filter(F.size("probes") > 0)
        .dropDuplicates(["key"])
        .select("key", "n_words", F.inline("probes"))
    )
    return probed_docs, _verify_candidates(skew_join(probes, prefixes, "shingle"))


def _count_document_frequencies(
    docs: DataFrame, bloom: BloomFilter, widths: list[int]
) -> DataFrame:
    """Count the documents that contain each benchmark shingle."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        _, shingles = _filter_shingles(
            Words.of(texts, PUNCTUATION_TABLE), bloom, widths
        )
        return shingles.distinct().to_lists()

    hits = docs.select(
        F.explode(map_texts("text", extract_shingles, "array<long>")).alias("shingle")
    )
    return hits.groupBy("shingle").agg(F.count("*").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each window's `slack + 1` rarest shingles, where `slack` is how many may be missing."""
    entry = F.struct(F.zeroifnull("frequency").alias("frequency"), "shingle", "offset")
    min_overlap = F.ceil(
        F.size("by_rarity") * F.lit(containment).cast("decimal(10, 9)")
    )
    return (
        skew_join(shingles, frequencies, "shingle", "left")
        .groupBy("item_id", "words", "width")
        .agg(F.sort_array(F.collect_list(entry)).alias("by_rarity"))
        .withColumn("slack", (F.size("by_rarity") - min_overlap).cast("int"))
        .select("*", F.inline(F.slice("by_rarity", 1, F.col("slack") + 1)))
        .drop("by_rarity", "frequency")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Check candidate windows against the document's words and return the ranges that match."""
    length = F.size("words")
    width = F.col("width")
    slack = F.col("slack")
    aligned_start = F.col("position") - F.col("offset")
    min_start = F.greatest(
        aligned_start - slack, F.col("position") + width - length, F.lit(0)
    )
    max_start = F.least(
        aligned_start + slack, F.col("position"), F.col("n_words") - length
    )
    context_offset = (F.col("start") - F.col("context_start")).cast("int")

    def is_missing(offset: Column) -> Column:
        nearby = F.sequence(
            F.greatest(offset - slack, F.lit(0)),
            F.least(offset + slack, length - width),
        )
        shingle = F.slice("words", offset + 1, width)
        return ~F.exists(
            nearby,
            lambda i: F.slice("context", context_offset + i + 1, width) == shingle,
        )

    return (
        candidates.filter((F.col("n_words") >= length) & (min_start <= max_start))
        .withColumn("start", F.explode(F.sequence(min_start, max_start)))
        .filter(
            F.size(F.filter(F.sequence(F.lit(0), length - width), is_missing)) <= slack
        )
        .select("key", "item_id", "start", (F.col("start") + length).alias("end"))
    )


def _extract_windows(items: pa.Array, config: MatchConfig) -> pa.Array:
    words = Words.of(items, PUNCTUATION_TABLE)
    shingles = ngram_hashes(words.hashes, config.shingle_words, whole_if_short=True)
    word_counts = words.hashes.lengths
    lengths = np.minimum(word_counts, config.window_words)
    starts = Ragged.of_ranges(
        0, np.where(word_counts > 0, word_counts - lengths + 1, 0)
    )
    item_idx = starts.rows

    word_idx = Ragged.of_ranges(
        words.hashes.offsets[item_idx] + starts.values, lengths[item_idx]
    )
    shingle_counts = np.maximum(lengths[item_idx] - config.shingle_words + 1, 1)
    shingle_idx = Ragged.of_ranges(
        shingles.offsets[item_idx] + starts.values, shingle_counts
    )
    windows = to_struct_array(
        words=to_list_array(word_idx.offsets, words.spelled(word_idx.values)),
        shingles=to_list_array(
            shingle_idx.offsets, to_arrow(shingles.values[shingle_idx.values])
        ),
    )
    return to_list_array(starts.offsets, windows)


def _filter_shingles(
    words: Words, bloom: BloomFilter, widths: list[int]
) -> tuple[np.ndarray, Ragged]:
    """Return the first-word indices and per-text hashes of shingles that pass the Bloom filter."""
    positions, hashes = [], []
    for width in widths:
        shingles = ngram_hashes(words.hashes, width)
        hit_idx = bloom.passing(shingles.values)
        hits = shingles.at(hit_idx)
        positions.append(hit_idx + (words.hashes.offsets - shingles.offsets)[hits.rows])
        hashes.append(hits.values)
    order = np.argsort(np.concatenate(positions), kind="stable")
    positions = np.concatenate(positions)[order]
    return positions, words.hashes.at(positions).holding(np.concatenate(hashes)[order])


def _probe(
    texts: pa.Array, bloom: BloomFilter, widths: list[int], config: MatchConfig
) -> pa.Array:
    """Return each text's candidate prefix shingles, with enough context words to verify a window."""
    words = Words.of(texts, PUNCTUATION_TABLE)
    positions, shingles = _filter_shingles(words, bloom, widths)
    text_starts = words.hashes.offsets[shingles.rows]
    text_ends = words.hashes.offsets[shingles.rows + 1]
    starts = np.maximum(
        positions - (config.window_words - config.shingle_words), text_starts
    )
    contexts = Ragged.of_ranges(
        starts, np.minimum(positions + config.window_words, text_ends) - starts
    )
    probes = to_struct_array(
        shingle=shingles.values,
        position=positions - text_starts,
        context_start=starts - text_starts,
        context=to_list_array(contexts.offsets, words.spelled(contexts.values)),
    )
    return to_struct_array(
        n_words=words.hashes.lengths, probes=to_list_array(shingles.offsets, probes)
    )
