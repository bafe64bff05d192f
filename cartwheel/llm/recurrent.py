"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

One layer reads a window of words in both directions. Attention weighs the
states of all positions, and their weighted mean gives one logit per window.
Arrays of steps are time-major: (step, window, ...).
"""

from __future__ import annotations

import numpy as np

DIRECTIONS = ("forward", "backward")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_network(inputs: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """Parameters by name: per direction input, state and bias weights of the gates (update, reset, candidate)."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = {"attention": 0.1 * draw(2 * hidden), "output": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
    for way in DIRECTIONS:
        net |= {f"{way}_input": draw(inputs, 3 * hidden), f"{way}_state": draw(hidden, 3 * hidden), f"{way}_bias": np.zeros(3 * hidden, np.float32)}
    return net


def _steps(count: int, way: str) -> range:
    return range(count) if way == "forward" else range(count - 1, -1, -1)


def window_logits(net: dict[str, np.ndarray], projected: dict[str, np.ndarray], words: np.ndarray, filled: np.ndarray | None) -> np.ndarray:
    """Logit per window. `projected` has each word's gate inputs by direction, `words` (step, window) indexes them.

    `filled` (step, window) marks real positions; None if all are. Only two
    numbers per position are kept: the attention score and what the state adds
    to the logit.
    """
    steps, windows = words.shape
    score, value = np.zeros((steps, windows), np.float32), np.zeros((steps, windows), np.float32)
    for k, way in enumerate(DIRECTIONS):
        recurrent = net[f"{way}_state"]
        size = len(recurrent)
        reads = np.stack([net["attention"][k * size : (k + 1) * size], net["output"][k * size : (k + 1) * size]], axis=1)
        state = np.zeros((windows, size), np.float32)
        for t in _steps(steps, way):
            given, held = projected[way][words[t]], state @ recurrent
            gates = sigmoid(given[:, : 2 * size] + held[:, : 2 * size])
            update = gates[:, :size]
            candidate = np.tanh(given[:, 2 * size :] + gates[:, size:] * held[:, 2 * size :])
            state = candidate + update * (state - candidate)
            if filled is not None:
                state *= filled[t][:, None]
            read = state @ reads
            score[t] += read[:, 0]
            value[t] += read[:, 1]
    if filled is not None:
        score = np.where(filled, score, -np.inf)
    weight = np.exp(score - score.max(axis=0))
    return (weight * value).sum(axis=0) / weight.sum(axis=0) + net["bias"][0]


def loss_gradients(net: dict[str, np.ndarray], inputs: np.ndarray, filled: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Logits, gradients of the mean weighted log loss by parameter, and gradients of `inputs` (step, window, feature)."""
    steps, windows, _ = inputs.shape
    kept, states = {}, []
    for way in DIRECTIONS:
        recurrent = net[f"{way}_state"]
        size = len(recurrent)
        given = inputs @ net[f"{way}_input"] + net[f"{way}_bias"]
        out, state, trace = np.zeros((steps, windows, size), np.float32), np.zeros((windows, size), np.float32), {}
        for t in _steps(steps, way):
            held = state @ recurrent
            gates = sigmoid(given[t, :, : 2 * size] + held[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            candidate = np.tanh(given[t, :, 2 * size :] + reset * held[:, 2 * size :])
            trace[t] = (state, update, reset, candidate, held[:, 2 * size :])
            state = (candidate + update * (state - candidate)) * filled[t][:, None]
            out[t] = state
        kept[way] = trace
        states.append(out)
    both = np.concatenate(states, axis=2)
    score = np.where(filled, both @ net["attention"], -np.inf)
    weight = np.exp(score - score.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * both).sum(axis=0)
    logits = pooled @ net["output"] + net["bias"][0]

    error = (sigmoid(logits) - labels) * weights / windows
    to_pooled = error[:, None] * net["output"]
    to_weight = (both * to_pooled).sum(axis=2)
    to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
    grads = {"output": pooled.T @ error, "bias": error.sum(keepdims=True), "attention": np.einsum("tw,twh->h", to_score, both)}
    to_both = weight[:, :, None] * to_pooled + to_score[:, :, None] * net["attention"]
    to_inputs = np.zeros_like(inputs)
    for k, way in enumerate(DIRECTIONS):
        recurrent = net[f"{way}_state"]
        size = len(recurrent)
        to_given, to_recurrent, carried = np.zeros((steps, windows, 3 * size), np.float32), np.zeros_like(recurrent), np.zeros((windows, size), np.float32)
        for t in reversed(_steps(steps, way)):
            before, update, reset, candidate, held = kept[way][t]
            to_state = (to_both[t, :, k * size : (k + 1) * size] + carried) * filled[t][:, None]
            to_candidate = to_state * (1 - update) * (1 - candidate**2)
            to_update = to_state * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * held * reset * (1 - reset)
            to_given[t] = np.concatenate([to_update, to_reset, to_candidate], axis=1)
            to_held = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
            to_recurrent += before.T @ to_held
            carried = to_state * update + to_held @ recurrent.T
        grads |= {f"{way}_state": to_recurrent, f"{way}_bias": to_given.sum(axis=(0, 1)), f"{way}_input": np.einsum("twi,twg->ig", inputs, to_given)}
        to_inputs += to_given @ net[f"{way}_input"].T
    return logits, grads, to_inputs


class Adam:
    """Adam steps on named parameters, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = {name: np.zeros_like(x) for name, x in parameters.items()}
        self.square = {name: np.zeros_like(x) for name, x in parameters.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, grad in grads.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            self.parameters[name] -= self.rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-8)
