"""A convolutional network over hashed word embeddings, with its forward and backward pass.

A word's vector is the sum of the embeddings of its hash and of its prefix hashes, so unseen
inflections share parameters with their stem. All hashes index one fixed-size table. Filters of
several widths are convolved over the words and max-pooled over the text (Kim, EMNLP 2014).

Labels apply to whole texts, which can have hundreds of positions, and max pooling propagates the
gradient to just one position, initially a random one. Training therefore uses log-sum-exp pooling
and anneals its temperature toward max pooling. Every position and filter receives a gradient, so
the weights can be randomly initialized. Weight decay on the embeddings and lower learning rates
for rare ones prevent overfitting.
"""

import numpy as np
import pyarrow as pa

from tempoboard.llm import arrays, networks
from tempoboard.llm.letters import Alphabet, WordBatch
from tempoboard.llm.networks import TrainingExamples, Weights

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING = 8
# Row 0 is always zero. It is used for padding and for hashes masked by dropout.
EMBEDDING_TABLE_ROWS = 1 << 19

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_WIDEST = max(WIDTHS)
_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
_WORDS_AT_ONCE = 1 << 14
_EMBEDDING_SCALE, _FILTER_SCALE = 0.08, 0.3
_BATCH_DOCUMENTS = 32
_LEARNING_RATE = 0.01
_DROPOUT = 0.15
# The temperature anneals over this fraction of steps, then embedding updates ramp down to zero.
_FIRST_TEMPERATURE = 0.1
_LAST_TEMPERATURE = 1e-3
_SOFT_SHARE = 0.7
# A row used by _HALF_RATE_EXAMPLES examples gets half of the embedding learning rate.
_EMBEDDING_RATE, _HALF_RATE_EXAMPLES = 3.0, 10
_FADING, _FADE_EVERY = 0.93, 10
# Keep output weights positive so harmless words cannot offset an insult and no filter goes dead.
_MIN_OUTPUT = 0.2
# The bias must adapt quickly, or training suppresses common words instead and misses their phrases.
_BIAS_LEARNING_RATE = 2.0


class WordNetwork:
    """A text CNN. ``embedding`` is the embedding table; ``weights`` holds all other parameters."""

    def __init__(self, rng: np.random.Generator):
        self._alphabet = Alphabet()
        # All filters are stored at the maximum width; narrower ones are zero-padded.
        self._in_width = np.arange(_WIDEST)[:, None, None] < np.repeat(
            WIDTHS, FILTERS_PER_WIDTH
        )
        filters = networks.init_random_weights(
            rng, _FILTER_SCALE, _WIDEST, EMBEDDING, _FILTERS
        )
        self.embedding = networks.init_random_weights(
            rng, _EMBEDDING_SCALE, EMBEDDING_TABLE_ROWS, EMBEDDING
        )
        self.embedding[0] = 0
        self.weights = {
            "filters": filters * self._in_width,
            "filter_bias": np.zeros(_FILTERS, np.float32),
            "output": np.abs(
                networks.init_random_weights(rng, _FILTERS**-0.5, _FILTERS)
            ),
            "output_bias": np.zeros(1, np.float32),
        }

    @classmethod
    def fitted(
        cls, training_data: TrainingExamples, steps: int, seed: int
    ) -> "WordNetwork":
        """Train a new network on the full text of each example."""
        texts, labels, log_odds = training_data
        rng = np.random.default_rng(seed)
        network = cls(rng)
        examples = [
            rows
            for chunk in arrays.iter_text_slices(texts)
            for rows in network.rows_of(chunk)
        ]
        doc_freq = np.bincount(
            np.concatenate([*map(arrays.distinct, examples)]),
            minlength=EMBEDDING_TABLE_ROWS,
        )
        learning_rates = (
            _EMBEDDING_RATE * doc_freq / (doc_freq + _HALF_RATE_EXAMPLES)
        ).astype(np.float32)
        optimizer = networks.Adam(network.weights, _LEARNING_RATE, steps)
        batches = networks.balanced_batches(labels, _BATCH_DOCUMENTS, steps, rng)
        for step, batch in enumerate(batches):
            anneal_factor = max(0, 1 - step / (_SOFT_SHARE * steps))
            temperature = _LAST_TEMPERATURE + anneal_factor * _FIRST_TEMPERATURE
            masked = [
                examples[i] * (rng.random(examples[i].shape) > _DROPOUT) for i in batch
            ]
            dense_grads, rows, d_vectors = network.gradients(
                masked, labels[batch], temperature
            )
            optimizer.step(dense_grads)
            network.weights["output_bias"] -= (
                _BIAS_LEARNING_RATE * dense_grads["output_bias"]
            )
            np.maximum(
                network.weights["output"], _MIN_OUTPUT, out=network.weights["output"]
            )

            lr_scale = min(1, (1 - step / steps) / (1 - _SOFT_SHARE))
            updates = d_vectors[:, None] * (lr_scale * learning_rates[rows])[:, :, None]
            flat_indices = rows[:, :, None] * EMBEDDING + np.arange(EMBEDDING)
            np.subtract.at(
                network.embedding.ravel(), flat_indices.ravel(), updates.ravel()
            )
            if step % _FADE_EVERY == 0:
                network.embedding *= _FADING**lr_scale
        network.weights["output_bias"] += log_odds
        return network

    def rows_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the embedding row indices of each word, as one array per text."""
        words = self._alphabet.words(texts)
        return np.split(_rows(words)[words.spelling], words.offsets[1:-1])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic, using all of its words."""
        words = self._alphabet.words(texts)
        vectors = np.vstack([self.embedding[:1], self._embed(_rows(words))])
        padded, offsets = _pad_between_texts(words.spelling + 1, words.offsets)
        text_ids = arrays.parent_indices(np.diff(offsets))
        pooled = np.zeros((len(texts), _FILTERS), np.float32)
        for start in range(0, len(text_ids), _WORDS_AT_ONCE):
            chunk = padded[start : start + _WORDS_AT_ONCE + _WIDEST - 1]
            chunk_text_ids, text_starts = np.unique(
                text_ids[start : start + _WORDS_AT_ONCE], return_index=True
            )
            responses = self._responses(vectors.take(chunk, 0)) * (
                chunk[: 1 - _WIDEST] > 0
            )
            chunk_max = np.maximum.reduceat(responses, text_starts, 1)
            pooled[chunk_text_ids] = np.maximum(pooled[chunk_text_ids], chunk_max.T)
        return networks.sigmoid(
            pooled @ self.weights["output"] + self.weights["output_bias"]
        )

    def gradients(
        self, examples: list[np.ndarray], labels: np.ndarray, temperature: float
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return the weight gradients, and each position's embedding rows and vector gradient.

        The loss is the mean cross-entropy. Each filter is pooled as
        ``t log(mean(exp(response / t)))`` over a text and its two padding positions.
        """
        weights = self.weights
        word_offsets = arrays.lengths_to_offsets([len(rows) for rows in examples])
        rows, offsets = _pad_between_texts(np.concatenate(examples), word_offsets)
        is_word = _pad_between_texts(np.ones(word_offsets[-1], bool), word_offsets)[0][
            : offsets[-1]
        ]
        vectors = self._embed(rows)
        lengths = np.diff(offsets)
        num_positions = offsets[-1]
        responses = self._responses(vectors) * is_word
        maxima = np.maximum.reduceat(responses, offsets[:-1], 1)
        exp_scores = np.exp(
            np.maximum((responses - maxima.repeat(lengths, 1)) / temperature, -30)
        )
        exp_sums = np.add.reduceat(exp_scores, offsets[:-1], 1)
        pooled = maxima + temperature * np.log(
            exp_sums / lengths.astype(exp_sums.dtype)
        )
        logits = weights["output"] @ pooled + weights["output_bias"]

        d_logits = (networks.sigmoid(logits) - labels) / len(labels)
        d_pooled = np.outer(weights["output"], d_logits)
        d_responses = (d_pooled / exp_sums).repeat(lengths, 1) * exp_scores * is_word
        d_filters = np.zeros_like(weights["filters"])
        d_vectors = np.zeros_like(vectors)
        for shift in range(_WIDEST):
            d_filters[shift] = (d_responses @ vectors[shift : shift + num_positions]).T
            d_vectors[shift : shift + num_positions] += (
                weights["filters"][shift] @ d_responses
            ).T
        dense_grads = {
            "filters": d_filters * self._in_width,
            "filter_bias": d_responses.sum(1),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return dense_grads, rows, d_vectors

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embedding.take(column, 0) for column in rows.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return the convolution outputs before the ReLU, with shape (filters, positions)."""
        num_positions = len(vectors) - _WIDEST + 1
        filters = self.weights["filters"]
        products = (
            filters[shift].T @ vectors[shift : shift + num_positions].T
            for shift in range(_WIDEST)
        )
        return sum(products, self.weights["filter_bias"][:, None])


def _rows(words: WordBatch) -> np.ndarray:
    """Return the embedding row indices for each spelling."""
    hashes = words.prefix_hashes(_STEM_LENGTHS)
    # Fall back to the whole-word hash when a word is too short for a prefix.
    hashes = np.where(hashes > 0, hashes, hashes[:, :1]) + np.arange(
        hashes.shape[1], dtype="u8"
    )
    return (arrays.splitmix64(hashes) % (EMBEDDING_TABLE_ROWS - 1) + 1).astype(np.int32)


def _pad_between_texts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each text so that a filter starting on one of its words cannot overlap the next."""
    lengths, pad_width = np.diff(offsets), _WIDEST - 1
    offsets = arrays.lengths_to_offsets(lengths + pad_width)
    padded = np.zeros((offsets[-1] + pad_width, *values.shape[1:]), values.dtype)
    padded[arrays.concat_ranges(offsets[:-1], lengths)] = values
    return padded, offsets
