"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

from deckwright.llm.ragged import Ragged

_LANE = 64


def best_spans(
    scores: np.ndarray, sequences: Ragged, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start step and label of each span on the optimal paths, ordered by step.

    `scores[label, step]` holds integers, with steps aligned to the values of `sequences`. A path's
    score is the sum of its label scores minus `penalty` for each label change. Ties are broken in
    favor of the lower label and the longer span.
    """
    num_steps = scores.shape[1]
    switch_scores = np.full(num_steps, -penalty, np.int32)
    switch_scores[sequences.firsts] = 0
    path_scores = _forward_pass(scores, switch_scores)

    switched = np.ones(path_scores.shape, bool)
    switched[:, 1:] = path_scores[:, :-1] < -penalty
    switched[:, sequences.firsts] = True
    last_switch = np.maximum.accumulate(
        switched * np.arange(num_steps, dtype=np.int32), axis=1
    )

    start_labels = np.full(num_steps, -1, np.int32)
    first, last = sequences.firsts, sequences.lasts
    while len(last):
        label = path_scores[:, last].argmax(axis=0)
        start = last_switch[label, last]
        start_labels[start] = label
        first, last = first[start > first], start[start > first] - 1
    starts = np.flatnonzero(start_labels >= 0)
    return starts, start_labels[starts]


def _forward_pass(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Compute the best path score for each label and step, relative to that step's maximum.

    Steps are split into lanes that are processed in parallel, starting from a guessed state. A lane
    is recomputed until its initial state matches the previous lane's final state, so the result is
    exact. This converges in a few passes because the switch penalty caps how far a path can trail.
    """
    num_labels, num_steps = scores.shape
    num_lanes = -(-num_steps // _LANE)
    padding = num_lanes * _LANE - num_steps
    emissions = np.pad(scores, ((0, 0), (0, padding))).reshape(
        num_labels, num_lanes, _LANE
    )
    emissions = np.ascontiguousarray(emissions.transpose(2, 0, 1))
    switch_scores = np.pad(switch_scores, (0, padding)).reshape(num_lanes, _LANE).T

    path_scores = np.empty_like(emissions)
    initial_states = np.zeros((num_labels, num_lanes), np.int32)
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        states = emissions.take(stale_lanes, axis=2)
        prev_state = initial_states[:, stale_lanes]
        for state, switch_score in zip(states, switch_scores.take(stale_lanes, axis=1)):
            state += np.maximum(prev_state, switch_score)
            state -= state.max(axis=0)
            prev_state = state
        path_scores[:, :, stale_lanes] = states
        final_states = path_scores[-1, :, :-1]
        stale_lanes = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return path_scores.transpose(1, 2, 0).reshape(num_labels, num_lanes * _LANE)[
        :, :num_steps
    ]
