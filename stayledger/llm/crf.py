"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for batched sequence tagging.

Labels use BIO encoding: 0 is outside any span, and ``2k + 1`` and ``2k + 2`` begin and continue a span of type ``k``.
Tokens with identical features share a *form* id, and form 0 is the padding beyond a sequence's boundaries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# A token's label depends on the features of the tokens at these relative offsets.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_FORBIDDEN_SCORE = -1e4


class Weights(NamedTuple):
    """``features`` is indexed by (offset, feature, label) and ``transitions`` by (label, next label)."""

    features: np.ndarray
    transitions: np.ndarray


class Sequences:
    """Sequences packed in time-major order, longest first, without padding: all first tokens, then all second, etc."""

    def __init__(
        self, forms: np.ndarray, lengths: np.ndarray, form_features: np.ndarray
    ):
        """``forms`` concatenates the form ids of all sequences. ``form_features`` lists each form's feature indices."""
        sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
        timesteps = np.arange(len(forms)) - (np.cumsum(lengths) - lengths)[sequence_ids]
        step_offsets = np.append(0, np.cumsum(np.bincount(timesteps)))
        self.slots = (
            step_offsets[timesteps]
            + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
        )
        self.steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        # For each timestep after the first: the slots of the preceding tokens and of the current tokens.
        self.links = [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]

        padding = max(_CONTEXT_OFFSETS)
        positions = np.arange(len(forms)) + padding * (sequence_ids + 1)
        padded_forms = np.zeros(len(forms) + padding * (len(lengths) + 1), np.intp)
        padded_forms[positions] = forms
        positions = self.laid_out(positions)
        self.contexts = [
            padded_forms.take(positions + offset) for offset in _CONTEXT_OFFSETS
        ]
        self.form_features = form_features

    def laid_out(self, per_token: np.ndarray) -> np.ndarray:
        per_slot = np.empty_like(per_token)
        per_slot[self.slots] = per_token
        return per_slot

    def scores(self, weights: Weights) -> np.ndarray:
        """Return emission scores per slot and label: the summed feature weights over the token's context window."""
        form_scores = weights.features[:, self.form_features].sum(axis=2)
        scores = form_scores[0].take(self.contexts[0], axis=0)
        for table, context in zip(form_scores[1:], self.contexts[1:], strict=True):
            scores += table.take(context, axis=0)
        for first_step in self.steps[:1]:
            scores[first_step, 2::2] = _FORBIDDEN_SCORE
        return scores


def viterbi(sequences: Sequences, weights: Weights) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence."""
    best_scores = np.ascontiguousarray(sequences.scores(weights).T)
    for prev, curr in sequences.links:
        # Normalize by the outside label's score to avoid losing precision on long sequences.
        prev_scores = best_scores[:, prev] - best_scores[0, prev]
        best_scores[:, curr] += (
            prev_scores[:, None, :] + weights.transitions[:, :, None]
        ).max(axis=0)

    labels = np.zeros(best_scores.shape[1], np.intp)
    for prev, curr in reversed(sequences.links):
        labels[curr] = best_scores[:, curr].argmax(axis=0)
        best_scores[:, prev] += weights.transitions.take(labels[curr], axis=1)
    for first_step in sequences.steps[:1]:
        labels[first_step] = best_scores[:, first_step].argmax(axis=0)
    return labels[sequences.slots]


def fit_weights(
    sequences: Sequences,
    labels: np.ndarray,
    n_span_types: int,
    max_iter: int = 100,
    l2_penalty: float = 0.05,
) -> Weights:
    """Maximize the log likelihood of ``labels`` minus ``l2_penalty`` times half the sum of squared weights."""
    n_labels = 2 * n_span_types + 1
    label, next_label = np.indices((n_labels, n_labels))
    is_allowed = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | ((label + 1) // 2 == next_label // 2)
    )
    shape = (len(_CONTEXT_OFFSETS), sequences.form_features.max() + 1, n_labels)

    def unpack_weights(params: np.ndarray) -> Weights:
        features, transitions = np.split(params, [np.prod(shape)])
        return Weights(
            features.reshape(shape),
            np.where(is_allowed, transitions.reshape(label.shape), _FORBIDDEN_SCORE),
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, grads = log_likelihood(sequences, labels, unpack_weights(params))
        return l2_penalty * (
            params @ params
        ) / 2 - value, l2_penalty * params - np.concatenate(grads, axis=None)

    return unpack_weights(
        _minimize_lbfgs(
            loss, np.zeros(np.prod(shape) + n_labels**2), max_iter
        ).astype(np.float32)
    )


def log_likelihood(
    sequences: Sequences, labels: np.ndarray, weights: Weights
) -> tuple[float, Weights]:
    """Return the log likelihood and its gradient (observed minus expected counts) using scaled forward-backward."""
    scores = sequences.scores(weights)
    exp_transitions = np.exp(weights.transitions)
    true_labels = sequences.laid_out(labels)
    slots = np.arange(len(true_labels))
    exp_emissions = np.exp(scores - scores[slots, true_labels, None])
    scale = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scale
    backward = np.ones_like(exp_emissions)
    for prev, curr in sequences.links:
        unnormalized = forward[prev] @ exp_transitions * exp_emissions[curr]
        scale[curr] = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / scale[curr]

    observed = np.zeros_like(exp_transitions)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in reversed(sequences.links):
        weighted_backward = exp_emissions[curr] * backward[curr] / scale[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected += exp_transitions * (forward[prev].T @ weighted_backward)
        np.add.at(observed, (true_labels[prev], true_labels[curr]), 1)

    residuals = np.ascontiguousarray(-(forward * backward).T)
    residuals[true_labels, slots] += 1
    feature_grads = np.zeros_like(weights.features)
    for table, context in zip(feature_grads, sequences.contexts, strict=True):
        form_grads = np.transpose(
            [
                np.bincount(context, row, len(sequences.form_features))
                for row in residuals
            ]
        )
        np.add.at(table, sequences.form_features, form_grads[:, None, :])
    return (observed * weights.transitions).sum() - np.log(scale).sum(), Weights(
        feature_grads, observed - expected
    )


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex ``loss``, which returns its value and gradient, using L-BFGS."""
    (value, grad), history = loss(params), deque(maxlen=10)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-3:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        # Cap the step at a few units per weight to keep the exponentiated scores within floating-point range.
        direction /= max(1, np.abs(direction).max() / 4)
        while (trial := loss(params + direction))[0] > value + 1e-4 * (
            direction @ grad
        ):
            direction /= 2
        history.append((direction, trial[1] - grad))
        params, (value, grad) = params + direction, trial
    return params
