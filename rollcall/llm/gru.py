"""A bidirectional gated recurrent unit (GRU) network that classifies each byte in a text window.

Windows are the columns of an array of shape ``(time, windows)``, padded at the end with ``PADDING``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters or their gradients. The first axis of every field except ``bias`` is the direction."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_weights(units: int, num_labels: int, rng: np.random.Generator) -> Weights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = sample_normal(0.1, 2, 3, PADDING + 1, units)
    # Saturate the update gate at zero for padding, so that it neither changes the hidden state nor gets a gradient.
    inputs[:, _UPDATE, PADDING] = -100
    return Weights(
        inputs,
        sample_normal(units**-0.5, 2, 3, units, units),
        sample_normal(0.1, 2, num_labels, units),
        sample_normal(0, num_labels, 1),
    )


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape ``(time, label, windows)``. Padded positions are all zero."""
    logits = np.zeros(
        (len(windows), len(weights.bias), windows.shape[1]), weights.bias.dtype
    )
    for direction, order in enumerate(_DIRECTION_SLICES):
        for step_logits, step in zip(
            logits[order], _forward_pass(weights, direction, windows[order])
        ):
            step_logits += weights.outputs[direction] @ step.after.T
    return _softmax(logits + weights.bias) * (windows != PADDING)[:, None]


def compute_gradient(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy over unpadded positions by backpropagation through time."""
    tapes = [
        list(_forward_pass(weights, direction, windows[order]))
        for direction, order in enumerate(_DIRECTION_SLICES)
    ]
    states = [
        np.stack([step.after for step in tape])[order]
        for tape, order in zip(tapes, _DIRECTION_SLICES)
    ]
    logit_grads = _softmax(
        sum(out @ state.mT for out, state in zip(weights.outputs, states))
        + weights.bias
    )
    logit_grads[:, labels, np.arange(len(labels))] -= 1
    valid_mask = windows != PADDING
    logit_grads *= valid_mask[:, None] / max(1, valid_mask.sum())

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTION_SLICES):
        grads.outputs[direction] = (logit_grads @ states[direction]).sum(axis=0)
        state_grads = (logit_grads.mT @ weights.outputs[direction])[order]
        gate_grads, grads.recurrent[direction] = _backward_pass(
            tapes[direction], weights.recurrent[direction], state_grads
        )
        grads.inputs[direction] = _sum_by_byte(gate_grads, windows[order])
    return grads


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per batch of windows and labels at the given learning rates, clipping gradient norm to 1."""
    weights = Weights(*map(np.copy, weights))
    first_moments = [*map(np.zeros_like, weights)]
    second_moments = [*map(np.zeros_like, weights)]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        grads = compute_gradient(weights, *batch)
        clip_divisor = max(
            1.0, float(sum(np.square(grad).sum() for grad in grads)) ** 0.5
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weight -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-7)
            )
    return weights


def _forward_pass(
    weights: Weights, direction: int, windows: np.ndarray
) -> Iterator[_StepCache]:
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for byte_ids in windows:
        gates = inputs.take(byte_ids, axis=1)
        hidden_proj = state @ recurrent
        gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
        _apply_sigmoid(gates[:_CANDIDATE])
        reset, update, candidate = gates
        candidate += reset * hidden_proj[_CANDIDATE]
        next_state = np.tanh(candidate, out=candidate) - state
        next_state *= update
        next_state += state
        yield _StepCache(state, gates, hidden_proj[_CANDIDATE], next_state)
        state = next_state


def _backward_pass(
    tape: list[_StepCache], recurrent: np.ndarray, state_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients of the gate inputs and the ``recurrent`` weights."""
    gate_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
    recurrent_grad = np.zeros_like(recurrent)
    recurrent_transposed = np.ascontiguousarray(recurrent.mT)
    next_step_grad = 0
    for t, (prev_state, (reset, update, candidate), hidden_proj, _) in reversed(
        list(enumerate(tape))
    ):
        state_grad = state_grads[t] + next_step_grad
        candidate_grad = state_grad * update * (1 - candidate * candidate)
        proj_grad = candidate_grad * reset
        skip_grad = state_grad * (1 - update)
        reset_grad = proj_grad * hidden_proj * (1 - reset)
        update_grad = skip_grad * update * (candidate - prev_state)
        gate_grads[:, t] = reset_grad, update_grad, candidate_grad
        stacked_proj_grads = np.stack([reset_grad, update_grad, proj_grad])
        recurrent_grad += prev_state.T @ stacked_proj_grads
        next_step_grad = skip_grad + (stacked_proj_grads @ recurrent_transposed).sum(
            axis=0
        )
    return gate_grads, recurrent_grad


def _sum_by_byte(gate_grads: np.ndarray, windows: np.ndarray) -> np.ndarray:
    units = gate_grads.shape[-1]
    flat_indices = (
        windows[..., None].astype(np.int64) * units + np.arange(units)
    ).ravel()
    sums = [
        np.bincount(flat_indices, grads.ravel(), (PADDING + 1) * units)
        for grads in gate_grads
    ]
    return np.reshape(sums, (3, PADDING + 1, units))


def _apply_sigmoid(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
