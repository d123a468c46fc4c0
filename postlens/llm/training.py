"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def fit_adamw(
    weights: Weights,
    gradient_fn: Callable[[Weights, np.ndarray], Weights],
    num_examples: int,
    steps: int,
    rate: float,
    decay: float,
    batch_size: int = 64,
) -> Weights:
    """Train with AdamW, decaying the learning rate linearly to zero.

    ``gradient_fn`` receives the current weights and the example indices of a mini-batch.
    """
    rng = np.random.default_rng(0)
    weights = {name: value.copy() for name, value in weights.items()}
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1 if num_examples else 0):
        learning_rate = rate * (1 - (step - 1) / steps)
        batch_idx = rng.choice(
            num_examples, min(batch_size, num_examples), replace=False
        )
        for name, gradient in gradient_fn(weights, batch_idx).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (update + decay * weights[name])
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
