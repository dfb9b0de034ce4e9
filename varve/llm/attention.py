"""Multiple-instance learning with gated attention (Ilse et al., 2018).

Each document is a bag whose instances are passages. Only bags are labeled, and attention learns
which passages determine the label. Passages are encoded from their features and learned word
embeddings.
"""

from typing import NamedTuple

import numpy as np

from varve.llm.batches import group_offsets
from varve.llm.passages import N_FEATURES, WORD_BUCKETS, Passages

_WORD_SIZE = 2
_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_STEPS, _BAGS_PER_STEP = 750, 128
_LEARNING_RATE = 0.02
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.999
_PRIOR_PRECISION = 0.1
# Embedding regularization: update damping, as a pseudo-count of documents, and L1 shrinkage per
# step, as a fraction of the learning rate. Only words that consistently predict one label end up
# with a nonzero embedding.
_WORD_DAMPING, _WORD_SHRINKAGE = 3.0, 0.1


class GatedAttention(NamedTuple):
    """Model weights. Every matrix except ``lexicon`` (the embeddings) has a final bias row."""

    lexicon: np.ndarray
    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray

    @classmethod
    def untrained(cls, log_odds: float = 0) -> "GatedAttention":
        """Initialize a model that predicts the same log-odds for every bag."""
        rng = np.random.default_rng(0)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))

        return cls(
            lexicon=np.zeros((_WORD_SIZE, WORD_BUCKETS), np.float32),
            encoder=init_layer(N_FEATURES + _WORD_SIZE, _ENCODING_SIZE),
            content=init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
            gate=init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
            attention=init_layer(_ATTENTION_SIZE, 1),
            classifier=np.append(np.zeros(_ENCODING_SIZE), log_odds)[:, None],
        )

    def forward(self, passages: Passages) -> "Activations":
        """Encode the instances, apply attention pooling, and score each bag."""
        bag_sizes = passages.passages_per_text
        word_offsets = group_offsets(passages.words_per_passage)
        bag_starts = group_offsets(bag_sizes)[:-1]
        cumsums = (
            np.append(0, np.cumsum(row[passages.words], dtype=float))
            for row in self.lexicon
        )
        instances = np.column_stack(
            [passages.features, *(np.diff(s[word_offsets]) for s in cumsums)]
        )
        encoded = np.tanh(_affine(instances, self.encoder))
        content = np.tanh(_affine(encoded, self.content))
        gate = _sigmoid(_affine(encoded, self.gate))
        logits = _affine(content * gate, self.attention)
        weights = np.exp(
            logits - np.maximum.reduceat(logits, bag_starts).repeat(bag_sizes, axis=0)
        )
        weights /= np.add.reduceat(weights, bag_starts).repeat(bag_sizes, axis=0)
        pooled = np.add.reduceat(weights * encoded, bag_starts)
        scores = _sigmoid(_affine(pooled, self.classifier)).ravel()
        return Activations(instances, encoded, content, gate, weights, pooled, scores)

    def gradient(self, passages: Passages, labels: np.ndarray) -> "GatedAttention":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        instances, encoded, content, gate, weights, pooled, scores = self.forward(
            passages
        )
        bag_sizes = passages.passages_per_text
        d_log_odds = (scores - labels)[:, None] / len(labels)
        d_pooled = (d_log_odds @ self.classifier[:-1].T).repeat(bag_sizes, axis=0)
        deviation = encoded - pooled.repeat(bag_sizes, axis=0)
        d_logits = weights * (d_pooled * deviation).sum(axis=1, keepdims=True)
        d_gated = d_logits @ self.attention[:-1].T
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            weights * d_pooled
            + d_content @ self.content[:-1].T
            + d_gate @ self.gate[:-1].T
        )
        d_encoder = d_encoded * (1 - encoded**2)
        d_words = (self.encoder[N_FEATURES:-1] @ d_encoder.T).repeat(
            passages.words_per_passage, 1
        )
        d_embeddings = [
            np.bincount(passages.words, row, WORD_BUCKETS) for row in d_words
        ]
        return GatedAttention(
            lexicon=np.array(d_embeddings, self.lexicon.dtype),
            encoder=_affine_gradient(instances, d_encoder),
            content=_affine_gradient(encoded, d_content),
            gate=_affine_gradient(encoded, d_gate),
            attention=_affine_gradient(content * gate, d_logits),
            classifier=_affine_gradient(pooled, d_log_odds),
        )


class Activations(NamedTuple):
    """Forward pass outputs. ``weights`` holds the attention weights, which sum to 1 per bag."""

    instances: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit(passages: Passages, labels: np.ndarray) -> GatedAttention:
    """Train with Adam and a Gaussian prior (L2 regularization). Training is deterministic.

    Word embeddings are frozen for the first third of the steps, so they learn only what the
    features cannot explain.
    """
    feature_means = passages.features.mean(axis=0)
    passages = passages._replace(features=passages.features - feature_means)
    model = GatedAttention.untrained()
    rng = np.random.default_rng(0)
    embeddings, *layers = model
    initial_word_weights = model.encoder[N_FEATURES:-1].copy()
    embedding_optimizer = _Adam(_WORD_DAMPING / len(labels))
    layer_optimizers = [_Adam(1e-8) for _ in layers]
    for step in range(_STEPS):
        batch_idx = rng.choice(
            len(labels), min(len(labels), _BAGS_PER_STEP), replace=False
        )
        d_embeddings, *d_layers = model.gradient(
            passages.of_texts(batch_idx), labels[batch_idx]
        )
        lr = _LEARNING_RATE * (1 - step / _STEPS)
        for weights, grad, optimizer in zip(layers, d_layers, layer_optimizers):
            grad[:-1] += weights[:-1] * _PRIOR_PRECISION / len(labels)
            weights -= lr * optimizer.direction(grad)
        # Freeze these weights so the prior cannot decay them to zero before the embeddings train.
        model.encoder[N_FEATURES:-1] = initial_word_weights
        if 3 * step >= _STEPS:
            embeddings -= lr * embedding_optimizer.direction(d_embeddings)
            embeddings -= embeddings.clip(-lr * _WORD_SHRINKAGE, lr * _WORD_SHRINKAGE)
    model.encoder[-1] -= feature_means @ model.encoder[:N_FEATURES]
    return model


class _Adam:
    """Adam optimizer state for one parameter array (Kingma and Ba, 2015)."""

    def __init__(self, damping: float):
        self._damping = damping
        self._steps = 0
        self._mean = 0
        self._square = 0

    def direction(self, grad: np.ndarray) -> np.ndarray:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (grad - self._mean)
        self._square += (1 - _SCALE_MOMENTUM) * (grad**2 - self._square)
        scale = np.sqrt(self._square / (1 - _SCALE_MOMENTUM**self._steps))
        return self._mean / (1 - _MOMENTUM**self._steps) / (scale + self._damping)


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _affine_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
