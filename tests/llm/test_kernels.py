"""Test the NumPy kernels against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deckwright.llm.columns import iter_text_batches
from deckwright.llm.compact_windows import build_compact_windows
from deckwright.llm.quality import fit_hinge_loss
from deckwright.llm.ragged import Ragged, lengths_to_offsets
from deckwright.llm.training import Calibration
from deckwright.llm.viterbi import best_spans
from deckwright.llm.words import WHITESPACE_TABLE, Words, ngram_hashes
from tests.llm.support import tokenize_on_whitespace

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts_strategy = st.lists(st.none() | st.text("aAbÉ\x00 \n😀", max_size=30), max_size=6)


def to_ragged(rows: list[list[int]]) -> Ragged:
    values = np.array([value for row in rows for value in row], np.uint64)
    return Ragged(values, lengths_to_offsets(list(map(len, rows))))


@deterministic_settings
@given(texts_strategy, st.integers(1, 40))
def test_batches_contain_each_text_exactly_once(texts, batch_size):
    batches = list(iter_text_batches(pa.array(texts, pa.string()), batch_size))
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    decoded = [
        row.tobytes().decode() for batch in batches for row in Ragged.of_bytes(batch)
    ]
    assert decoded == [text or "" for text in texts]


@deterministic_settings
@given(texts_strategy, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    words = Words.of(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    expected = [[word[0] for word in tokenize_on_whitespace(text)] for text in texts]
    assert words.spelled(np.arange(len(words.starts))).to_pylist() == sum(expected, [])

    shingle_hash_pairs = set()
    for row, hashes in zip(
        expected, ngram_hashes(words.hashes, width, whole_if_short=True)
    ):
        count = max(len(row) - width + 1, 1) if row else 0
        shingles = [tuple(row[i : i + width]) for i in range(count)]
        shingle_hash_pairs |= set(zip(shingles, hashes.tolist(), strict=True))
    assert (
        len(shingle_hash_pairs)
        == len(dict(shingle_hash_pairs))
        == len({hash_value for _, hash_value in shingle_hash_pairs})
    )


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=40), max_size=4), st.integers(1, 9)
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(rows, width):
    values = sum(rows, [])

    def find_wide_nodes(start: int, stop: int) -> list[tuple]:
        if stop - start < width:
            return []
        node = min(range(start, stop), key=values.__getitem__)
        return [
            *find_wide_nodes(start, node),
            (node, start, stop),
            *find_wide_nodes(node + 1, stop),
        ]

    tokens = to_ragged(rows)
    windows = build_compact_windows(
        tokens.holding(tokens.values << np.uint64(32)), width
    )
    expected = [
        (node, max(start, node - width + 1), min(node, stop - width))
        for row in range(len(rows))
        for node, start, stop in find_wide_nodes(*tokens.offsets[row : row + 2])
    ]
    assert (
        list(zip(windows.nodes, windows.first_starts, windows.last_starts)) == expected
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 400), max_size=4), st.integers(0, 200), st.integers(1, 4)
)
def test_vectorized_viterbi_finds_optimal_path(lengths, penalty, num_labels):
    scores = np.random.default_rng(penalty).integers(
        -9, 9, (num_labels, sum(lengths)), np.int32
    )
    steps = Ragged(np.arange(sum(lengths)), lengths_to_offsets(lengths))
    starts, span_labels = best_spans(scores, steps, penalty)
    path = np.repeat(span_labels, np.diff(starts, append=sum(lengths)))
    for row_steps in steps:
        best_scores = np.zeros(num_labels)
        for step in row_steps:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[:, step]
            )
        num_transitions = np.count_nonzero(np.diff(path[row_steps]))
        assert (
            scores[path[row_steps], row_steps].sum() - penalty * num_transitions
            == best_scores.max()
        )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 4)) / 2
    labels = np.where(
        points @ [2, -1, 0, 1] + 0.3 + rng.normal(size=200) / 4 > 0, 1, -1
    )
    features = to_ragged([[0, 1, 2, 3]] * 200)
    weights = fit_hinge_loss(
        features, features.holding(points.ravel()), labels, 4, cost=0.5
    )

    def objective(w: np.ndarray) -> float:
        return (
            w @ w / 2
            + 0.5 * np.maximum(0, 1 - labels * (points @ w[:-1] + w[-1])).sum()
        )

    min_perturbed_loss = min(
        objective(weights + noise) for noise in rng.normal(size=(2000, 5)) / 20
    )
    assert objective(weights) <= 1.005 * min_perturbed_loss


def test_calibration_recovers_logistic_curve_and_handles_degenerate_inputs():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibration = Calibration.fit(
        scores, rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * scores))
    )
    assert abs(calibration.slope - 2) < 0.1 and abs(calibration.intercept + 1) < 0.1
    assert Calibration.fit(np.zeros(0), np.zeros(0)) == Calibration(0, 0)
    assert Calibration.fit(np.ones(9), np.zeros(9)).intercept < -2
    assert Calibration.fit(np.arange(4.0), np.array([1, 1, 0, 0])).slope == 0
