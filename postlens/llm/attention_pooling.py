"""A multiple-instance classifier over bags of passages, using gated attention (Ilse, Tomczak and Welling, 2018)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from postlens.llm.batches import sizes_to_offsets, segment_ids, concat_ranges
from postlens.llm.training import Weights, fit_adamw, sigmoid

_ENCODER_DIM = 32
_ATTENTION_DIM = 16


class _ForwardResult(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """A bag classifier. Bag ``b`` is rows ``offsets[b]:offsets[b + 1]`` of the feature matrix and must be non-empty."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        feature_weights: np.ndarray,
        steps: int,
    ) -> "AttentionNetwork":
        """Jointly train the encoder, attention and classifier on binary bag labels. With no bags, all scores are 0.5.

        Features are standardised, then scaled by ``feature_weights`` so many weak ones don't outweigh a few strong ones.
        """
        centre = features.sum(axis=0, dtype=float) / max(len(features), 1)
        scale = feature_weights / (
            0.05 + (features.std(axis=0) if len(features) else 0)
        )

        def compute_batch_gradients(weights: Weights, bag_ids: np.ndarray) -> Weights:
            sizes = offsets[bag_ids + 1] - offsets[bag_ids]
            inputs = (features[concat_ranges(offsets[bag_ids], sizes)] - centre) * scale
            return gradients(weights, inputs, sizes_to_offsets(sizes), labels[bag_ids])

        return cls(
            centre,
            scale,
            fit_adamw(
                initial_weights(len(centre)),
                compute_batch_gradients,
                len(labels),
                steps,
                0.01,
                0.3,
            ),
        )

    def predict(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's score and each passage's attention weight within its bag."""
        result = forward(self.weights, (features - self.centre) * self.scale, offsets)
        return result.scores, result.attention


def initial_weights(num_features: int) -> Weights:
    """Initialise the hidden layers randomly, and the classifier and biases to zero."""
    rng = np.random.default_rng(0)
    shapes = {
        "encoder": (num_features, _ENCODER_DIM),
        "content": (_ENCODER_DIM, _ATTENTION_DIM),
        "gate": (_ENCODER_DIM, _ATTENTION_DIM),
        "attention": (_ATTENTION_DIM,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(_ENCODER_DIM),
        "classifier": np.zeros(_ENCODER_DIM),
        "bias": np.zeros(1),
    }


def forward(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray
) -> _ForwardResult:
    """Encode the passages, pool each bag using a softmax over gated attention scores, and classify the result."""
    bag_ids = segment_ids(offsets)
    starts = offsets[:-1]
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return _ForwardResult(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["classifier"] + weights["bias"]),
    )


def gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, inputs, offsets
    )
    bag_ids = segment_ids(offsets)
    d_logit = (scores - labels) / len(labels)
    d_attention_logits = (
        attention
        * d_logit[bag_ids]
        * ((encoded - pooled[bag_ids]) @ weights["classifier"])
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = np.outer(attention * d_logit[bag_ids], weights["classifier"])
    d_encoded = (
        d_encoded + d_content @ weights["content"].T + d_gate @ weights["gate"].T
    ) * (1 - encoded**2)
    return {
        "encoder": inputs.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_attention_logits,
        "classifier": pooled.T @ d_logit,
        "bias": d_logit.sum(keepdims=True),
    }
