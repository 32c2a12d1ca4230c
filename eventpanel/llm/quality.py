"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk's bytes are embedded, convolved with learned filters and
max-pooled, and a hidden layer maps the pooled activations to a logit. The document's logit is the length-weighted
mean over its chunks, so a single good or bad line does not dominate the score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from eventpanel.functions.columns import ColumnLike
from eventpanel.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from eventpanel.llm.texts import text_udf, to_utf8
from eventpanel.llm.training import (
    Adam,
    TrainingSample,
    SampleLimits,
    sample_labelled_documents,
    sigmoid,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
EMBEDDING_SIZE = 6
FILTERS = 32
HIDDEN_UNITS = 32
# This byte never appears in valid UTF-8.
PADDING = b"\xff"

CHUNKS_PER_PASS = 128
TEXTS_PER_LABEL_AND_STEP = 16
CHUNKS_PER_TEXT_AND_STEP = 4


class ChunkBatch(NamedTuple):
    """A batch of chunked texts: the padded chunk bytes, each chunk's unpadded size, and each text's chunk count."""

    data: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def chunk_texts(texts: list[bytes]) -> ChunkBatch:
    """Split texts into chunks that overlap by more than the filter width. An empty text gets one all-padding chunk."""
    lengths = np.array([len(text) for text in texts], np.int64)
    counts = 1 + np.maximum(-((CHUNK_BYTES - lengths) // CHUNK_STRIDE), 0)
    text_indices = parent_indices(counts)
    starts = concat_ranges(0, counts) * CHUNK_STRIDE
    padded = np.frombuffer((PADDING * CHUNK_BYTES).join([*texts, b""]), np.uint8)
    data = sliding_window_view(padded, CHUNK_BYTES)[
        lengths_to_offsets(lengths + CHUNK_BYTES)[text_indices] + starts
    ]
    return ChunkBatch(
        data, np.clip(lengths[text_indices] - starts, 1, CHUNK_BYTES), counts
    )


class QualityModel(NamedTuple):
    """The network weights (about 3,400 parameters)."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: ColumnLike = "text") -> Column:
        """Return the probability that a text is high quality. A null text is scored as an empty one."""
        return text_udf(lambda texts: pa.array(self.probabilities(texts)), "double")(
            to_utf8(text)
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Compute :meth:`score` for in-memory UTF-8 texts."""
        data, sizes, counts = chunk_texts(texts)
        batches = (
            data[start : start + CHUNKS_PER_PASS]
            for start in range(0, len(data), CHUNKS_PER_PASS)
        )
        logits = np.concatenate(
            [
                self._layers(self._responses(chunks).max(axis=0))[-1]
                for chunks in batches
            ]
        )
        text_indices = parent_indices(counts)
        return sigmoid(
            np.bincount(text_indices, logits * sizes) / np.bincount(text_indices, sizes)
        )

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss for a batch with the same number of chunks per text."""
        chunks = batch.reshape(-1, CHUNK_BYTES)
        activations = self._responses(chunks)
        max_positions = activations.argmax(axis=0)
        pooled, hidden, logits = self._layers(
            np.take_along_axis(activations, max_positions[None], axis=0)[0]
        )
        errors = sigmoid(logits.reshape(batch.shape[:2]).mean(axis=1)) - labels
        grad_logits = (np.repeat(errors, batch.shape[1]) / len(chunks)).astype(
            logits.dtype
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T * (pooled > 0)

        # Max-pooling backpropagates only to the bytes in each filter's argmax window.
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(FILTER_BYTES),
        ]
        grad_filters = np.einsum(
            "cfw,cf->wf",
            self.embedding[window_bytes].reshape(*max_positions.shape, -1),
            grad_pooled,
        )
        grad_bytes = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(window_bytes.ravel(), grad, minlength=256)
                for grad in grad_bytes.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return windows.swapaxes(0, 1) @ self.filters

    def _layers(
        self, max_activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output + self.output_bias


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    bound: SampleLimits = SampleLimits(),
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train the network on a sample of the labelled documents, capped by ``bound``. Text is the only input feature.

    Null labels are ignored. Unless both classes are present, the model always predicts the smoothed positive rate,
    which is 0.5 when there are no labelled documents.
    """
    return train_network(
        sample_labelled_documents(docs, labels, label, bound, seed), steps, seed
    )


def train_network(sample: TrainingSample, steps: int, seed: int) -> QualityModel:
    """Train for ``steps`` gradient steps, each on a class-balanced mini-batch of randomly sampled chunks."""
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if sample.has_both_labels:
        data, sizes, counts = chunk_texts(sample.texts)
        byte_offsets = lengths_to_offsets(sizes)
        text_offsets = byte_offsets[lengths_to_offsets(counts)]
        indices_by_label = [np.flatnonzero(sample.labels == value) for value in (0, 1)]
        optimiser = Adam(list(model), rate=0.02, steps=steps)
        for _ in range(steps):
            text_indices = np.concatenate(
                [
                    rng.choice(indices, TEXTS_PER_LABEL_AND_STEP)
                    for indices in indices_by_label
                ]
            )
            shape = (len(text_indices), CHUNKS_PER_TEXT_AND_STEP)
            byte_positions = rng.integers(
                text_offsets[text_indices, None],
                text_offsets[text_indices + 1, None],
                shape,
            )
            batch = data[
                np.searchsorted(byte_offsets, byte_positions, side="right") - 1
            ]
            optimiser.step(model.gradients(batch, sample.labels[text_indices]))
    # Training batches were class-balanced, so add the prior log odds to restore the true class distribution.
    model.output_bias[:] += sample.prior_log_odds
    return model


def _init_model(rng: np.random.Generator) -> QualityModel:
    def init_weights(num_inputs: int, num_outputs: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (num_inputs, num_outputs)).astype(np.float32)

    window_size = FILTER_BYTES * EMBEDDING_SIZE
    return QualityModel(
        embedding=init_weights(256, EMBEDDING_SIZE, 0.5),
        filters=init_weights(window_size, FILTERS, window_size**-0.5),
        filter_bias=np.full(FILTERS, -0.5, np.float32),
        hidden=init_weights(FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
        hidden_bias=np.zeros(HIDDEN_UNITS, np.float32),
        output=np.zeros(HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )
