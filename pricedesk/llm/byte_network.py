"""A byte-level convolutional neural network for document classification, implemented in NumPy.

Each document is split into overlapping chunks that cover its full text. Each chunk's byte embeddings pass through a
1D convolution, max pooling and a hidden layer. The activations are then mean- and max-pooled across chunks to produce
one probability, which reflects both the document's overall content and its most distinctive chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pricedesk.llm.arrays import lengths_to_offsets, parent_indices

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
EMBEDDING_SIZE = 16
FILTER_WIDTH = 4
N_FILTERS = 32
HIDDEN_SIZE = 32

# Padding symbol for documents shorter than one chunk.
_PADDING = 256
# Sized so that a block's convolution outputs fit in the CPU cache.
_CHUNKS_PER_BLOCK = 16


class Chunks(NamedTuple):
    """A symbol matrix with one row per chunk, and the offsets of each document's chunks."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Chunks:
        """Split each document into one or more chunks, aligning the last chunk with the end of the document."""
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - CHUNK_BYTES, 0)
        chunk_offsets = lengths_to_offsets(1 - (-last_start // CHUNK_STRIDE))
        rows = parent_indices(chunk_offsets)
        starts = offsets[rows] + np.minimum(
            (np.arange(len(rows)) - chunk_offsets[rows]) * CHUNK_STRIDE,
            last_start[rows],
        )
        padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
        symbols = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[
            starts
        ].astype(np.int16)
        symbols[np.arange(CHUNK_BYTES) >= lengths[rows, None]] = _PADDING
        return cls(symbols, chunk_offsets)


class ByteNetwork(NamedTuple):
    """Network weights. Also used to hold their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, prior: float) -> ByteNetwork:
        """Initialize random weights, with an output layer that predicts ``prior`` for every document."""
        weights = (
            rng.normal(size=(_PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(size=(FILTER_WIDTH, EMBEDDING_SIZE, N_FILTERS))
            / (FILTER_WIDTH * EMBEDDING_SIZE) ** 0.5,
            rng.normal(size=(N_FILTERS, HIDDEN_SIZE)) / N_FILTERS**0.5,
            np.zeros(HIDDEN_SIZE),
            np.zeros(2 * HIDDEN_SIZE),
            np.log([prior / (1 - prior)]),
        )
        # Max-pooled features all start large. Zero-center the weights so the hidden layer sees their differences.
        weights[2][:] -= weights[2].mean(axis=0)
        return cls(*(weight.astype(np.float32) for weight in weights))

    def predict(self, chunks: Chunks) -> np.ndarray:
        """Return the positive-class probability for each document."""
        pooled = np.concatenate(
            [block.max(axis=0) for block in self._responses(chunks)]
        )
        return self._head(pooled, chunks.offsets)[-1]

    def gradient(self, chunks: Chunks, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss. Each filter backpropagates only through its argmax."""
        blocks = [
            (block.max(axis=0), block.argmax(axis=0))
            for block in self._responses(chunks)
        ]
        pooled, argmax = map(np.concatenate, zip(*blocks))
        activations, doc_features, probability = self._head(pooled, chunks.offsets)

        grad_logits = (probability - labels) / len(labels)
        rows = parent_indices(chunks.offsets)
        is_max = activations == doc_features[rows, HIDDEN_SIZE:]
        grad_mean_pool = self.output[:HIDDEN_SIZE] / np.diff(chunks.offsets)[rows, None]
        grad_max_pool = (
            self.output[HIDDEN_SIZE:]
            * is_max
            / np.add.reduceat(is_max, chunks.offsets[:-1])[rows]
        )
        grad_hidden = (
            grad_logits[rows, None]
            * (grad_mean_pool + grad_max_pool)
            * (1 - activations**2)
        )
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()

        grad_tables = np.empty((FILTER_WIDTH, _PADDING + 1, N_FILTERS))
        for offset, grad_table in enumerate(grad_tables):
            indices = np.take_along_axis(
                chunks.symbols, argmax + offset, axis=1
            ) * N_FILTERS + np.arange(N_FILTERS)
            grad_table.flat = np.bincount(indices.ravel(), grad_pooled, grad_table.size)
        return ByteNetwork(
            embedding=(grad_tables @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            filters=self.embedding.T @ grad_tables,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ doc_features,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks) -> Iterator[np.ndarray]:
        """Yield the convolution outputs for each block of chunks, indexed by (position, chunk, filter).

        The byte vocabulary is small, so outputs per byte and filter offset are precomputed in lookup tables.
        """
        tables = self.embedding @ self.filters
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        for start in range(0, len(chunks.symbols), _CHUNKS_PER_BLOCK):
            symbols = np.ascontiguousarray(
                chunks.symbols[start : start + _CHUNKS_PER_BLOCK].T, np.intp
            )
            feature_maps = tables[0].take(symbols[:n_positions], axis=0)
            for offset in range(1, FILTER_WIDTH):
                feature_maps += tables[offset].take(
                    symbols[offset : offset + n_positions], axis=0
                )
            yield feature_maps

    def _head(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-chunk hidden activations, their per-document mean and max, and each document's probability."""
        activations = np.tanh(
            pooled @ self.hidden.astype(np.float64) + self.hidden_bias
        )
        mean = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
        doc_features = np.hstack([mean, np.maximum.reduceat(activations, offsets[:-1])])
        return (
            activations,
            doc_features,
            (1 + np.tanh((doc_features @ self.output + self.output_bias) / 2)) / 2,
        )


def train(
    examples: Sequence[tuple[bytes, int]],
    n_steps: int = 400,
    batch_size: int = 32,
    lr: float = 0.01,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on full-document (text, label) pairs using Adam, decaying the learning rate linearly to zero.

    If either class is missing, the network always predicts the smoothed positive rate (0.5 with no examples).
    """
    rng = np.random.default_rng(seed)
    labels = np.array([label for _, label in examples])
    network = ByteNetwork.initial(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.choice(len(examples), min(batch_size, len(examples)), replace=False)
        texts = [examples[index][0] for index in batch]
        chunks = Chunks.of(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets([len(text) for text in texts]),
        )
        step_size = (
            lr * (1 - (step - 1) / n_steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network,
            network.gradient(chunks, labels[batch]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
