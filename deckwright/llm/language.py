"""Span-level language identification for mixed-language text.

A word is a run of letters in one script, and its candidate languages are those that use the script.
Each candidate is scored by the log-likelihood ratio of the word and its character trigrams against
the average language. Viterbi decoding then finds the best labelling, penalizing each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.errors import ConfigurationError
from deckwright.llm.columns import (
    BATCH_BYTES,
    sanitize_text,
    map_texts,
    configure_arrow_batch_size,
    iter_text_batches,
)
from deckwright.llm.ragged import (
    Ragged,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from deckwright.llm.scripts import NUM_SCRIPTS, UnicodeTables, get_unicode_tables
from deckwright.llm.viterbi import best_spans
from deckwright.llm.words import find_runs
from deckwright.session import materialize

UNDETERMINED = "und"
IDENTIFICATION_SCHEMA = (
    "struct<lang: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)

# These cap the model size at 512 KB per language, regardless of the training data.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# Layout of each language's count vector: trigram buckets, word buckets, then words per script.
_TRIGRAMS = slice(0, _BUCKETS)
_WORDS = slice(_BUCKETS, 2 * _BUCKETS)
_SCRIPT_COUNTS = slice(2 * _BUCKETS, None)
_NUM_COUNTERS = 2 * _BUCKETS + NUM_SCRIPTS

_UNITS_PER_NAT = 16
_POOLED_SHARE = 0.02
_EXCLUDED_SCORE = -(1 << 29)


@dataclass(frozen=True)
class _WordFeatures:
    """Per-word features: script, code point range, letter count and hash buckets."""

    scripts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    buckets: np.ndarray
    trigrams: Ragged

    @classmethod
    def of(cls, texts: pa.Array, tables: UnicodeTables) -> "_WordFeatures":
        lowercased = Ragged.of_bytes(pc.utf8_lower(texts)).values.tobytes().decode()
        code_points = np.frombuffer(lowercased.encode("utf-32-le"), np.uint32)
        char_scripts = Ragged(
            tables.script.take(code_points),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        )
        starts, ends = find_runs(char_scripts)
        words = Ragged(
            code_points[char_scripts.values > 0], lengths_to_offsets(ends - starts)
        )

        prev_chars = np.roll(words.values, 1)
        next_chars = np.roll(words.values, -1)
        prev_chars[words.firsts] = next_chars[words.lasts] = 0
        hashes = (
            prev_chars * np.uint32(0x9E3779B1)
            + words.values * np.uint32(0x85EBCA77)
            + next_chars
        )
        hashes ^= hashes >> 15
        hashes *= np.uint32(0xC2B2AE3D)

        scripts = char_scripts.at(starts)
        text_starts = char_scripts.offsets[scripts.rows]
        letter_counts = words.holding(
            tables.is_letter.take(words.values).astype(np.int32)
        ).sums()
        buckets = words.holding(hashes).sums() >> (32 - _BUCKET_BITS)
        trigrams = words.holding((hashes >> (32 - _BUCKET_BITS)).astype(np.intp))
        return cls(
            scripts,
            starts - text_starts,
            ends - text_starts,
            letter_counts,
            buckets,
            trigrams,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Scores per language and hash bucket, plus the scripts each language uses."""

    languages: tuple[str, ...]
    trigram_scores: np.ndarray
    word_scores: np.ndarray
    writes: np.ndarray
    tables: UnicodeTables

    def identify(self, text: Column | str, switch_penalty: float = 25.0) -> Column:
        """Return a struct with the primary `lang`, a `score` from 0 to 1, and labelled `spans`.

        Each language switch costs `switch_penalty` nats. Spans are end-exclusive code point ranges
        aligned to word boundaries. The primary language is the one whose spans have the most
        evidence (summed positive word scores); ties go to the one with more training text. The
        score is its fraction of the total evidence, reduced by every word that fits no language,
        such as a word in an unknown script.

        Text that is null or has no letters gets `und` with score 0, as does all text if the model
        was trained on an empty dataset.
        """
        penalty = round(switch_penalty * _UNITS_PER_NAT)
        batch_bytes = BATCH_BYTES // (1 + len(self.languages) // 16)
        return map_texts(
            text,
            lambda texts: self._identify(texts, penalty),
            IDENTIFICATION_SCHEMA,
            batch_bytes,
        )

    def _identify(self, texts: pa.Array, penalty: int) -> pa.Array:
        words = _WordFeatures.of(texts, self.tables)
        scores = self._score(words)
        span_starts, labels = best_spans(scores, words.scripts, penalty)
        spans = words.scripts.at(span_starts)
        bounds = np.append(span_starts, scores.shape[1])

        path_scores = scores[
            np.repeat(labels, np.diff(bounds)), np.arange(scores.shape[1])
        ]
        span_evidence = Ragged(
            np.maximum(path_scores, 0) / _UNITS_PER_NAT, bounds
        ).sums()
        uncertainty = (
            1 + words.scripts.holding((path_scores <= 0).astype(np.int32)).sums()
        )
        evidence = np.zeros((len(texts), len(self.languages)))
        np.add.at(evidence, (spans.rows, labels), span_evidence)
        has_span = np.zeros(evidence.shape, bool)
        has_span[spans.rows, labels] = True

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        has_letters = words.scripts.holding(words.letters).sums() > 0
        primary_idx = np.where(
            has_letters, (evidence + has_span).argmax(axis=1), len(self.languages)
        )
        span_structs = to_struct_array(
            start=words.starts[span_starts],
            end=words.ends[bounds[1:] - 1],
            lang=lang_codes.take(labels),
        )
        return to_struct_array(
            lang=lang_codes.take(primary_idx),
            score=has_letters
            * evidence.max(axis=1)
            / (evidence.sum(axis=1) + uncertainty),
            spans=to_list_array(spans.offsets, span_structs),
        )

    def _score(self, words: _WordFeatures) -> np.ndarray:
        """Return a language-by-word score matrix. Unknown scripts score 0 for every language."""
        scores = self.word_scores.take(words.buckets, axis=1).astype(np.int32)
        for lang_scores, weights in zip(scores, self.trigram_scores):
            lang_scores += words.trigrams.holding(
                weights.take(words.trigrams.values).astype(np.int32)
            ).sums()
        scripts = words.scripts.values
        fallback_scores = np.where(self.writes.any(axis=0), _EXCLUDED_SCORE, 0).astype(
            np.int32
        )
        return np.where(
            self.writes.take(scripts, axis=1), scores, fallback_scores[scripts]
        )


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    min_script_share: float = 0.02,
) -> LanguageModel:
    """Train a model from the word and trigram counts of labelled rows, including duplicates.

    Rows with a null language or no words are ignored. A language is associated with each script
    that accounts for at least `min_script_share` of its words. Each task pre-aggregates its texts
    into fixed-size vectors, so the data shuffled per task and collected to the driver is bounded
    regardless of language skew or corpus size.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tables = get_unicode_tables()
    labelled_docs = docs.select(F.col(lang).cast("string"), sanitize_text(text)).toDF(
        "lang", "text"
    )
    totals = materialize(
        labelled_docs.filter(F.col("lang").isNotNull())
        .mapInArrow(
            lambda batches: _count_features(batches, tables),
            "lang string, counter long, n long",
        )
        .groupBy("lang", "counter")
        .agg(F.sum("n").alias("n"))
    )
    lang_sizes = (
        totals.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang")
    )
    languages = [row.lang for row in lang_sizes.take(MAX_LANGUAGES + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ConfigurationError(
            f"The column {lang} names over {MAX_LANGUAGES} languages"
        )

    counts = np.zeros((len(languages), _NUM_COUNTERS), np.float32)
    for lang_counts, language in zip(counts, languages):
        lang_totals = totals.filter(F.col("lang") == language).drop("lang").toArrow()
        lang_counts[lang_totals["counter"].to_numpy()] = lang_totals["n"].to_numpy()
    return LanguageModel(
        tuple(languages),
        _log_ratios(counts[:, _TRIGRAMS]),
        _log_ratios(counts[:, _WORDS]),
        _normalize_counts(counts[:, _SCRIPT_COUNTS]) >= min_script_share,
        tables,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], tables: UnicodeTables
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_COUNTERS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            counts = totals[language.as_py()]
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _WordFeatures.of(texts, tables)
                counts[_TRIGRAMS] += np.bincount(
                    words.trigrams.values, minlength=_BUCKETS
                )
                counts[_WORDS] += np.bincount(words.buckets, minlength=_BUCKETS)
                counts[_SCRIPT_COUNTS] += np.bincount(
                    words.scripts.values, minlength=NUM_SCRIPTS
                )
    for language, counts in totals.items():
        nonzero_idx = np.flatnonzero(counts)
        lang_codes = pa.repeat(language, len(nonzero_idx))
        yield pa.record_batch(
            {"lang": lang_codes, "counter": nonzero_idx, "n": counts[nonzero_idx]}
        )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _log_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute quantized log ratios of per-language to pooled bucket probabilities.

    Each language is smoothed towards the pooled distribution. The pool includes a uniform
    distribution so that a single-language model still has a baseline to compare against.
    """
    probs = _normalize_counts(counts)
    pooled_probs = (probs.sum(axis=0) + 1 / _BUCKETS) / (len(probs) + 1)
    ratios = (1 - _POOLED_SHARE) * probs / pooled_probs + _POOLED_SHARE
    return np.round(np.log(ratios) * _UNITS_PER_NAT).astype(np.int16)
