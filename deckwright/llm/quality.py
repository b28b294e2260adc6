"""An NBSVM quality classifier: a linear SVM over naive Bayes features (Wang and Manning, 2012).

Each text is represented by binary features for its hashed token and token-shape n-grams. Features
are scaled by their log-count ratio between high- and low-quality examples, and a linear hinge-loss
model is fitted to the scaled vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwright.llm.columns import map_texts
from deckwright.llm.ragged import Ragged
from deckwright.llm.training import Calibration, assign_fold
from deckwright.llm.words import (
    PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    mix64,
    ngram_hashes,
    find_runs,
    span_hashes,
)
from deckwright.session import materialize

_FEATURE_BITS = 20
FEATURES = 1 << _FEATURE_BITS

# Target number of nonzero indicator features per training task (about 50 MB).
INDICATORS_PER_SHARD = 3_000_000

_NUM_FOLDS = 5
_MAX_EPOCHS = 50
_TOLERANCE = 0.02

# Byte classes: whitespace (0), word character (1) or symbol (2). A token is a run of one class.
_BYTE_CLASSES = bytes(
    (a != 32) + (a != b) for a, b in zip(WHITESPACE_TABLE, PUNCTUATION_TABLE)
)
# Token shapes keep symbols as they are and map every other byte to its character class.
_SHAPES = np.arange(256, dtype=np.uint64)
for _first, _last in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z"), (b"\x80", b"\xff")):
    _SHAPES[ord(_first) : ord(_last) + 1] = ord(_first)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. The last weight is the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    calibration: Calibration = Calibration(1.0, 0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null or empty text uses only the bias."""
        return self.calibration.probability(self.margin(text))

    def margin(self, text: Column | str) -> Column:
        def compute_margins(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            terms = (
                _normalize_features(features, self.ratios).values
                * self.weights[features.values]
            )
            return pa.array(
                features.holding(terms.astype(float)).sums() + self.weights[-1]
            )

        return map_texts(text, compute_margins, "double")


def train_quality_model(
    examples: DataFrame,
    *,
    cost: float = 1.0,
    indicators_per_shard: int = INDICATORS_PER_SHARD,
) -> QualityModel:
    """Train on `text` and `label` (1 is high quality) rows from `sample_labelled_examples`.

    Log-count ratios are computed on four of five folds. Those folds are split into task-sized
    shards, an SVM is fitted to each with the hinge loss scaled by `cost`, and the weights are
    averaged. The remaining fold calibrates the scores. With fewer than two classes, all texts get
    the same score.
    """
    features = map_texts(
        "text", lambda texts: _extract_features(texts).to_lists(), "array<int>"
    )
    sort_key = F.xxhash64("text", "label").alias("order")
    train_df = examples.filter(assign_fold(_NUM_FOLDS) > 0).select(
        sort_key, "label", features.alias("features")
    )
    train_df = materialize(train_df)
    counts = _sum_sparse_vectors(
        train_df.mapInArrow(_count_features, "place long, amount double"), 2 * FEATURES
    )
    ratios = _log_count_ratios(*counts.reshape(2, FEATURES))

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        shard_features = Ragged.of_lists(shard["features"].combine_chunks())
        signed_labels = 2 * shard["label"].to_numpy() - 1
        weights = fit_hinge_loss(
            shard_features,
            _normalize_features(shard_features, ratios),
            signed_labels,
            FEATURES,
            cost,
        )
        return pa.table(_to_sparse(weights))

    num_shards = int(counts.sum() // indicators_per_shard) + 1
    by_shard = train_df.withColumn("shard", F.pmod("order", F.lit(num_shards))).groupBy(
        "shard"
    )
    weights = _sum_sparse_vectors(
        by_shard.applyInArrow(fit_shard, "place long, amount double"), FEATURES + 1
    )
    model = QualityModel(ratios, (weights / num_shards).astype(np.float32))

    holdout_scores = (
        examples.filter(assign_fold(_NUM_FOLDS) == 0)
        .select(model.margin("text"), "label")
        .toArrow()
    )
    calibration = Calibration.fit(
        *(column.to_numpy() for column in holdout_scores.columns)
    )
    return QualityModel(model.ratios, model.weights, calibration)


def fit_hinge_loss(
    features: Ragged,
    values: Ragged,
    signed_labels: np.ndarray,
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights (bias last) minimizing `|w|^2 / 2 + cost * sum(max(0, 1 - y * (w @ x)))`.

    Each step solves exactly for the dual variable of one sparse row, clipped to `[0, cost]`.
    """
    weights = np.zeros(num_features + 1)
    duals = [0.0] * len(signed_labels)
    rows = list(
        zip(
            features, values, signed_labels.tolist(), (float(x @ x) + 1 for x in values)
        )
    )
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, x, y, squared_norm = rows[i]
            gradient = y * (weights[indices] @ x + weights[-1]) - 1
            delta = min(max(duals[i] - gradient / squared_norm, 0.0), cost) - duals[i]
            if delta:
                duals[i] += delta
                weights[indices] += delta * y * x
                weights[-1] += delta * y
                max_update = max(max_update, abs(delta) * squared_norm)
        if max_update < _TOLERANCE:
            break
    return weights


def _extract_features(texts: pa.Array) -> Ragged:
    """Return each text's distinct features: token 1- and 2-grams, and shape 1- and 3-grams.

    A token's shape encodes the classes of its first and last bytes and whether it repeats either
    of the previous two tokens. Shapes capture all caps, markup and repetition even in
    out-of-vocabulary words.
    """
    raw = Ragged.of_bytes(texts)
    byte_classes = np.frombuffer(
        raw.values.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    starts, ends = find_runs(raw.holding(byte_classes))
    tokens = raw.at(starts).holding(span_hashes(raw.values, starts, ends))
    row_ids = tokens.rows
    shapes = _SHAPES[raw.values[starts]] * 256 + _SHAPES[raw.values[ends - 1]]
    for lag in (1, 2):
        shapes *= 2
        shapes[lag:] += (tokens.values[lag:] == tokens.values[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
    shapes = tokens.holding(mix64(shapes))

    ngrams = (tokens, ngram_hashes(tokens, 2), shapes, ngram_hashes(shapes, 3))
    keys = [
        ngram.rows * FEATURES + (ngram.values.view(np.int64) & FEATURES - 1)
        for ngram in ngrams
    ]
    keys = np.sort(np.concatenate(keys))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)
    features = Ragged((keys & FEATURES - 1).astype(np.int32), offsets)
    return features.at(features.run_starts())


def _normalize_features(features: Ragged, ratios: np.ndarray) -> Ragged:
    """L2-normalize each text's log-count ratios so that long and short texts are comparable."""
    values = ratios[features.values]
    norms = np.maximum(np.sqrt(features.holding(values * values).sums()), 1e-6)
    return features.holding(values / np.repeat(norms, features.lengths))


def _log_count_ratios(neg_counts: np.ndarray, pos_counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to class size so unseen features get zero."""
    pos_fraction = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    return np.log(
        (pos_counts / pos_fraction + 2) / (neg_counts / (1 - pos_fraction) + 2)
    ).astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * FEATURES)
    for batch in batches:
        features = Ragged.of_lists(batch["features"])
        class_offsets = np.repeat(
            batch["label"].to_numpy() * FEATURES, features.lengths
        )
        np.add.at(counts, class_offsets + features.values, 1.0)
    yield pa.record_batch(_to_sparse(counts))


def _to_sparse(vector: np.ndarray) -> dict[str, np.ndarray]:
    indices = np.flatnonzero(vector)
    return {"place": indices, "amount": vector[indices]}


def _sum_sparse_vectors(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse vectors into a dense vector of length `size`."""
    totals = entries_df.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size)
    vector[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    return vector
