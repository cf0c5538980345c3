"""A byte-level convolutional network that scores the quality of whole documents.

Each text is split into overlapping chunks. The byte embeddings of each chunk pass through a 1D
convolution, max pooling and a hidden layer. The hidden activations are averaged over the document
to produce a single probability. Pooling per chunk lets the network detect features that are absent
from a passage, such as one that repeats a single word, while averaging keeps one anomalous line
from dominating the score of a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.llm import arrays, networks, training
from tempoboard.llm.networks import Classifier, TrainingExamples, Weights
from tempoboard.llm.training import SampleLimits

ACCEPT_THRESHOLD = 0.7

_CHUNK_BYTES, _FILTER_BYTES = 128, 5
# Adjacent chunks overlap so that every convolution window is fully contained in a chunk.
_STRIDE = _CHUNK_BYTES - _FILTER_BYTES + 1
_PADDING_ID = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BATCH = 32
_BATCH_DOCUMENTS = 32
_CHUNKS_PER_EXAMPLE = 6
_LEARNING_RATE = 0.01
_CROP_ONE_IN = 8


@dataclass(frozen=True)
class _Chunks:
    """Chunks for a batch of texts.

    An empty text has one chunk. The last chunk of a text is aligned to the end of that text.
    """

    data: np.ndarray
    starts: np.ndarray
    text_ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Chunks":
        data, offsets = arrays.to_bytes_and_offsets(texts)
        last_start = np.maximum(np.diff(offsets) - _CHUNK_BYTES, 0)
        counts = -(-last_start // _STRIDE) + 1
        text_idx = arrays.parent_indices(counts)
        chunk_idx = arrays.concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[text_idx] + np.minimum(
            chunk_idx * _STRIDE, last_start[text_idx]
        )
        return cls(
            data, starts, offsets[text_idx + 1], arrays.lengths_to_offsets(counts)
        )

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return one row of byte IDs per selected chunk, padded to the chunk length."""
        positions = self.starts[indices, None] + np.arange(_CHUNK_BYTES)
        in_text = positions < self.text_ends[indices, None]
        byte_ids = np.full(positions.shape, _PADDING_ID)
        byte_ids[in_text] = self.data[positions[in_text]]
        return byte_ids


class ByteNetwork:
    """Byte-level CNN with its forward and backward passes."""

    def __init__(self, rng: np.random.Generator):
        fan_in = _FILTER_BYTES * _EMBEDDING
        self.weights = {
            "embedding": networks.init_random_weights(
                rng, 0.5, _PADDING_ID + 1, _EMBEDDING
            ),
            "filters": networks.init_random_weights(
                rng, fan_in**-0.5, fan_in, _FILTERS
            ),
            "filter_bias": np.full(_FILTERS, -1, np.float32),
            "hidden": networks.init_random_weights(
                rng, _FILTERS**-0.5, _FILTERS, _HIDDEN
            ),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": networks.init_random_weights(rng, _HIDDEN**-0.5, _HIDDEN),
            "output_bias": np.zeros(1, np.float32),
        }

    @classmethod
    def fitted(cls, examples: TrainingExamples, steps: int, seed: int) -> "ByteNetwork":
        """Train a new network, sampling a few random chunks per batch example at each step."""
        rng = np.random.default_rng(seed)
        chunks = _Chunks.of(examples.texts)
        network, labels = cls(rng), examples.labels
        optimizer = networks.Adam(network.weights, _LEARNING_RATE, steps)
        for batch in networks.balanced_batches(labels, _BATCH_DOCUMENTS, steps, rng):
            start = chunks.offsets[batch, None]
            end = chunks.offsets[batch + 1, None]
            sampled_chunks = rng.integers(start, end, (len(batch), _CHUNKS_PER_EXAMPLE))
            byte_ids = chunks.symbols(sampled_chunks.ravel())
            # Randomly crop chunks. Few examples are shorter than a chunk, so the network would
            # otherwise learn padding as a spurious feature.
            crop_lengths = rng.integers(
                _FILTER_BYTES, _CROP_ONE_IN * _CHUNK_BYTES, (len(byte_ids), 1)
            )
            byte_ids[np.arange(_CHUNK_BYTES) >= crop_lengths] = _PADDING_ID
            optimizer.step(network.gradients(byte_ids, labels[batch]))
        network.weights["output_bias"] += examples.log_odds
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, using all of its chunks."""
        chunks = _Chunks.of(texts)
        pooled = np.empty((len(chunks.starts), _FILTERS), np.float32)
        for start in range(0, len(pooled), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch] = self._responses(self._windows(chunks.symbols(batch))).max(0)
        chunk_logits = (self._describe(pooled) @ self.weights["output"]).astype(
            np.float64
        )
        mean_logits = np.add.reduceat(chunk_logits, chunks.offsets[:-1]) / np.diff(
            chunks.offsets
        )
        return networks.sigmoid(mean_logits + self.weights["output_bias"])

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss.

        ``byte_ids`` must contain the same number of consecutive chunks for each label.
        """
        weights = self.weights
        chunks_per_label = len(byte_ids) // len(labels)
        windows = self._windows(byte_ids)
        feature_maps = self._responses(windows)
        pooled = feature_maps.max(0)
        positions = np.arange(len(feature_maps), dtype=np.uint8)
        argmax = ((feature_maps == pooled) * positions[:, None, None]).max(0)
        activations = self._describe(pooled)
        mean_activations = activations.reshape(
            len(labels), chunks_per_label, _HIDDEN
        ).mean(1)
        logits = mean_activations @ weights["output"] + weights["output_bias"]

        d_logits = (networks.sigmoid(logits) - labels) / len(labels)
        d_activations = (
            np.repeat(d_logits, chunks_per_label)[:, None]
            * weights["output"]
            / chunks_per_label
        )
        d_hidden = d_activations * (1 - activations**2)
        d_pooled = d_hidden @ weights["hidden"].T
        chunk_idx = np.arange(len(byte_ids))[:, None]
        argmax_bytes = byte_ids[
            chunk_idx[:, :, None], argmax[:, :, None] + np.arange(_FILTER_BYTES)
        ]
        d_embedded = (d_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        d_embedding = [
            np.bincount(argmax_bytes.ravel(), d, _PADDING_ID + 1) for d in d_embedded.T
        ]
        return {
            "embedding": np.column_stack(d_embedding),
            "filters": np.einsum("cfw,cf->wf", windows[argmax, chunk_idx], d_pooled),
            "filter_bias": d_pooled.sum(0),
            "hidden": (pooled + weights["filter_bias"]).T @ d_hidden,
            "hidden_bias": d_hidden.sum(0),
            "output": mean_activations.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _windows(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the byte embeddings of each convolution window, indexed by position and chunk."""
        embedded = (
            self.weights["embedding"].take(byte_ids, axis=0).reshape(len(byte_ids), -1)
        )
        windows = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, 1)[
            :, ::_EMBEDDING
        ]
        return np.ascontiguousarray(windows.swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        flat = windows.reshape(-1, windows.shape[2]) @ self.weights["filters"]
        return flat.reshape(*windows.shape[:2], _FILTERS)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        weights = self.weights
        return np.tanh(
            (pooled + weights["filter_bias"]) @ weights["hidden"]
            + weights["hidden_bias"]
        )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = 600,
    seed: int = 0,
) -> Classifier:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``label``; 1 means high quality).

    If the sample contains only one class, return a constant classifier for that class. If it is
    empty, return one that accepts every text.
    """
    examples = training.sample_labelled_examples(documents, labels, sample_limits)
    if len(np.unique(examples.labels)) < 2:
        return networks.ConstantClassifier(float(examples.labels.min(initial=1)))
    return ByteNetwork.fitted(examples, steps, seed)


def score_quality(
    documents: DataFrame, model: Classifier, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add a ``score`` for each row's full ``text``, and ``predicted`` (1 if score >= threshold).

    Null text is treated as empty. Each score depends only on the row's text, so duplicate rows get
    the same score and empty input gives empty output. Existing columns with these names are
    overwritten.
    """
    scored = documents.withColumn(
        "score", training.probability(documents.sparkSession, model)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_by_classifier(
    documents: DataFrame, model: Classifier, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` accepts, preserving all input columns."""
    return documents.where(
        training.probability(documents.sparkSession, model) >= threshold
    )
