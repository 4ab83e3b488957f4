"""A small byte-level convolutional network for text classification.

Each text is split into chunks that overlap by ``filter_width - 1`` bytes, so every filter sees every
byte window. Filter activations are max-pooled over each chunk, and a dense layer maps them to the
chunk's logit. The text's logit is the mean of its chunk logits, weighted by byte count.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordertide.llm.arrays import lengths_to_offsets

_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 32


@dataclass(frozen=True)
class NetworkConfig:
    chunk_bytes: int = 128
    filter_width: int = 5
    embedding_size: int = 8
    filters: int = 32
    hidden_units: int = 24
    steps: int = 500
    texts_per_step: int = 64
    chunks_per_text: int = 2
    learning_rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class ByteNetwork:
    recipe: NetworkConfig
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, config: NetworkConfig) -> "ByteNetwork":
        """Initialise a network with random filters and a zero output layer, so every text scores 0.5."""
        rng = np.random.default_rng(config.seed)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(size=(_PADDING_ID + 1, config.embedding_size)),
            "filters": init_layer(
                config.filter_width * config.embedding_size, config.filters
            ),
            # Centre the pooled values: the maximum of a chunk's unit-variance activations is about 2.
            "filter_bias": np.full(config.filters, -2.0),
            "hidden": init_layer(config.filters, config.hidden_units),
            "hidden_bias": np.zeros(config.hidden_units),
            "output": np.zeros(config.hidden_units),
            "output_bias": np.zeros(1),
        }
        return cls(
            config,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    @classmethod
    def fit(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: NetworkConfig,
    ) -> "ByteNetwork":
        """Train a network by minimising cross-entropy with Adam.

        Each step estimates the logit of every text in its mini-batch from a few chunks, sampled
        from the whole text in proportion to their byte count.
        """
        network = cls.untrained(config)
        rng = np.random.default_rng(config.seed)
        first_moment, second_moment = (
            {name: 0.0 for name in network.weights} for _ in range(2)
        )
        batch_shape = (config.texts_per_step, config.chunks_per_text)
        for step in range(1, config.steps + 1 if len(labels) else 0):
            text_indices = rng.integers(len(labels), size=batch_shape[0])
            text_starts = offsets[text_indices, None]
            text_ends = offsets[text_indices + 1, None]
            sampled_positions = (
                rng.random(batch_shape) * (text_ends - text_starts)
            ).astype(np.int64)
            chunk_starts = (
                text_starts + sampled_positions - sampled_positions % config.chunk_bytes
            )
            windows = network.windows(
                data, chunk_starts.ravel(), text_ends.repeat(batch_shape[1])
            )
            learning_rate = config.learning_rate * min(
                1, 2 * (1 - (step - 1) / config.steps)
            )
            for name, gradient in network.gradients(
                windows, labels[text_indices]
            ).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                scale = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
                network.weights[name] -= (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / scale
                )
        return network

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict one probability per text from all its chunks. An empty text is one chunk of padding."""
        stride = self.recipe.chunk_bytes
        chunk_counts = np.maximum(1, -(-np.diff(offsets) // stride))
        text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_starts = offsets[text_indices] + stride * (
            np.arange(len(text_indices))
            - lengths_to_offsets(chunk_counts)[text_indices]
        )
        text_ends = offsets[text_indices + 1]
        logits = np.empty(len(text_indices))
        for batch_start in range(0, len(text_indices), _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            _, activations = self._convolve(
                self.windows(data, chunk_starts[batch], text_ends[batch])
            )
            _, logits[batch] = self._judge(
                activations.max(axis=0) + self.weights["filter_bias"]
            )
        chunk_sizes = np.clip(text_ends - chunk_starts, 1, stride)
        return _sigmoid(
            np.bincount(text_indices, chunk_sizes * logits)
            / np.bincount(text_indices, chunk_sizes)
        )

    def windows(
        self, data: np.ndarray, chunk_starts: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        """Return sliding windows of byte ids, shaped (position, chunk, filter tap) and padded past ``text_ends``."""
        width = self.recipe.filter_width
        positions = (
            chunk_starts + np.arange(self.recipe.chunk_bytes + width - 1)[:, None]
        )
        byte_ids = (
            data.take(positions, mode="clip").astype(np.intp)
            if len(data)
            else positions
        )
        return sliding_window_view(
            np.where(positions < text_ends, byte_ids, _PADDING_ID), width, axis=0
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy. Each text must have the same number of consecutive chunks."""
        weights = self.weights
        num_chunks = windows.shape[1]
        inputs, activations = self._convolve(windows)
        max_indices = (activations.argmax(axis=0), np.arange(num_chunks)[:, None])
        pooled = activations.max(axis=0) + weights["filter_bias"]
        hidden, logits = self._judge(pooled)
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_output = (
            errors.repeat(num_chunks // len(labels)).astype(hidden.dtype) / num_chunks
        )
        grad_hidden = np.outer(grad_output, weights["output"]) * (hidden > 0)
        grad_pooled = grad_hidden @ weights["hidden"].T
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, self.recipe.embedding_size
        )
        byte_ids = windows[max_indices].ravel()
        return {
            "embedding": np.stack(
                [
                    np.bincount(byte_ids, grad, _PADDING_ID + 1)
                    for grad in grad_inputs.T
                ],
                1,
            ),
            "filters": np.einsum("cfi,cf->if", inputs[max_indices], grad_pooled),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_output @ hidden,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filters = self.weights["filters"]
        shape = (*windows.shape[:2], -1)
        inputs = (
            self.weights["embedding"].take(windows, axis=0).reshape(-1, len(filters))
        )
        return inputs.reshape(shape), (inputs @ filters).reshape(shape)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
