"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a text
is compressed with both, and the bytes saved by the toxic dictionary above a calibrated threshold
add to the score. This detects a few insults regardless of the length of the text.

Each word and its stems are encoded as fixed-width hash codes before compression. In raw text, a
short insult would save fewer bytes than chance matches within and across other words.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.llm.columns import map_texts
from deckwright.llm.ragged import Ragged, lengths_to_offsets
from deckwright.llm.training import Calibration, assign_fold
from deckwright.llm.words import PUNCTUATION_TABLE, Words, mix64, span_hashes
from deckwright.operators.joins import materialize_lookup, skew_join
from deckwright.operators.ranking import top_k
from deckwright.session import materialize

WINDOW_WORDS = 16
DICTIONARY_BYTES = 1 << 16

_COMMON_VOCABULARY_BYTES = 1 << 13
_STEM_BYTES = (4, 6)
_CODE_BYTES = 8
_NUM_FOLDS = 3

# A code is discriminative if it is at least this many times as frequent in one class as the other.
_MIN_ODDS = 20
# Each example contributes only its most discriminative codes to a dictionary. Otherwise, a few
# near-duplicates of one toxic text would make all its rare words look toxic.
_CODES_PER_EXAMPLE = 6


@dataclass(frozen=True)
class ToxicityModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    threshold: int = 0
    calibration: Calibration = Calibration(1.0, 0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text gets the lowest score."""
        return self.calibration.probability(
            _aggregate_savings(self.savings(text), self.threshold)
        )

    def savings(self, text: Column | str) -> Column:
        """Return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        return map_texts(
            text, lambda texts: self._savings(texts).to_lists(), "array<long>"
        )

    def _savings(self, texts: pa.Array) -> Ragged:
        windows = _build_windows(_encode_words(texts))
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_make_compressor(dictionary), windows.values)), np.int64
            )
            for dictionary in (self.ordinary_dictionary, self.toxic_dictionary)
        )
        return windows.holding(ordinary_sizes - toxic_sizes)


def train_toxicity_model(examples: DataFrame) -> ToxicityModel:
    """Train on `text` and `label` (1 is toxic) rows from `sample_labelled_examples`.

    The threshold and scores are calibrated on a held-out third of the examples, using dictionaries
    trained on the rest. The final dictionaries are trained on all examples. Duplicates count once.
    With fewer than two classes, all texts get the same score.
    """
    examples = examples.distinct()
    codes = map_texts(
        "text", lambda texts: _encode_words(texts).distinct().to_lists(), "array<long>"
    )
    held_out = (assign_fold(_NUM_FOLDS) == 0).alias("held_back")
    example_id = F.xxhash64("text").alias("example")
    encoded_df = examples.select(example_id, "label", held_out, codes.alias("codes"))
    example_codes_df = (
        materialize(encoded_df).withColumn("code", F.explode("codes")).drop("codes")
    )

    tuning_model = ToxicityModel(
        *_train_dictionaries(example_codes_df.filter("not held_back"))
    )
    savings_df = examples.filter(held_out).withColumn(
        "savings", tuning_model.savings("text")
    )
    scores_df = savings_df.select(
        "label", *(_aggregate_savings(F.col("savings"), t) for t in range(_CODE_BYTES))
    )
    labels, *scores_by_threshold = (
        column.to_numpy() for column in scores_df.toArrow().columns
    )
    calibrations = [Calibration.fit(scores, labels) for scores in scores_by_threshold]
    threshold = min(
        range(len(calibrations)),
        key=lambda t: calibrations[t].log_loss(scores_by_threshold[t], labels),
    )
    return ToxicityModel(
        *_train_dictionaries(example_codes_df), threshold, calibrations[threshold]
    )


def _train_dictionaries(example_codes_df: DataFrame) -> tuple[bytes, bytes]:
    """Build the toxic and ordinary dictionaries: discriminative codes, then a common vocabulary.

    The common vocabulary holds the codes most frequent in both classes. It has the same offset in
    both dictionaries, so sampling noise does not bias windows that have no discriminative codes.

    A code's strength is the log-likelihood ratio of its per-class counts against chance. To correct
    for multiple comparisons, it must exceed the maximum expected by chance among as many codes as
    the smaller class contains.
    """
    counts = [F.count_if(F.col("label") == label) for label in (0, 1)]
    class_sizes = example_codes_df.select(*counts).first()
    if min(class_sizes) == 0:
        return b"", b""
    rates = ordinary_rate, toxic_rate = [
        count / size for count, size in zip(counts, class_sizes)
    ]
    overall_rate = F.count("*") / sum(class_sizes)
    strength = sum(
        F.zeroifnull(n * F.log(rate / overall_rate)) for n, rate in zip(counts, rates)
    )
    dominant_label = F.when(toxic_rate >= _MIN_ODDS * ordinary_rate, 1).when(
        ordinary_rate >= _MIN_ODDS * toxic_rate, 0
    )
    code_stats_df = materialize(
        example_codes_df.groupBy("code")
        .agg(dominant_label, strength, F.least(*rates), F.count("*"))
        .toDF("code", "label", "strength", "everyday", "examples")
        .filter(F.col("examples") > 1)
    )
    common_vocabulary = _pack_dictionary(
        code_stats_df.filter(F.isnull("label")), "everyday", _COMMON_VOCABULARY_BYTES
    )
    discriminative_df = code_stats_df.filter(
        F.isnotnull("label") & (F.col("strength") >= math.log(min(class_sizes)))
    )
    order = [F.desc("strength"), "code"]
    matched_df = skew_join(
        example_codes_df, materialize_lookup(discriminative_df), ["code", "label"]
    )
    top_codes_df = top_k(matched_df, ["example", "label"], order, _CODES_PER_EXAMPLE)
    top_codes_df = materialize(
        top_codes_df.select("label", "code", "strength").distinct()
    )
    max_bytes = DICTIONARY_BYTES - _COMMON_VOCABULARY_BYTES
    class_vocabularies = (
        _pack_dictionary(
            top_codes_df.filter(F.col("label") == label), "strength", max_bytes
        )
        for label in (1, 0)
    )
    return tuple(codes + common_vocabulary for codes in class_vocabularies)


def _pack_dictionary(codes_df: DataFrame, score_col: str, max_bytes: int) -> bytes:
    """Pack the top-scoring codes into `max_bytes`, with the best last, where matches cost least."""
    top_rows = codes_df.orderBy(F.desc(score_col), "code").take(
        max_bytes // _CODE_BYTES
    )
    return np.array([row.code for row in reversed(top_rows)], np.int64).tobytes()


def _encode_words(texts: pa.Array) -> Ragged:
    """Encode each word of each text as the hashes of its stems followed by the full word's hash."""
    words = Words.of(texts, PUNCTUATION_TABLE)

    def hash_stems(size: int) -> np.ndarray:
        ends = np.minimum(words.ends, words.starts + size)
        return mix64(span_hashes(words.folded, words.starts, ends) + size)

    codes = np.column_stack([*map(hash_stems, _STEM_BYTES), words.hashes.values])
    return Ragged(codes.ravel(), words.hashes.offsets * codes.shape[1])


def _build_windows(codes: Ragged) -> Ragged:
    """Split each text's codes into windows, stored as zero-padded rows of a matrix.

    Full windows are padded too. Otherwise zstandard would store them raw and hide small savings.
    """
    window_size = WINDOW_WORDS * (len(_STEM_BYTES) + 1)
    offsets = lengths_to_offsets(-(-codes.lengths // window_size))
    padded_codes = np.zeros(offsets[-1] * window_size, np.uint64)
    padded_codes[Ragged.of_ranges(offsets[:-1] * window_size, codes.lengths).values] = (
        codes.values
    )
    return Ragged(
        np.pad(padded_codes.reshape(-1, window_size), ((0, 0), (0, 6))), offsets
    )


def _make_compressor(dictionary: bytes) -> Callable[[np.ndarray], bytes]:
    """Create a fast compressor without entropy coding of literals, which would not help hashes."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=17,
        window_log=17,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.rjust(DICTIONARY_BYTES, b"\xff"),
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def _aggregate_savings(savings: Column, threshold: int) -> Column:
    zero = F.lit(0).cast("long")
    excess = F.transform(
        savings, lambda bytes_saved: F.greatest(bytes_saved - threshold, zero)
    )
    return F.log1p(F.aggregate(excess, zero, lambda acc, x: acc + x))
