"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-size windows of UTF-8 bytes. A window passes through a byte embedding,
convolution filters of several widths, max pooling and a softmax layer (Kim, "Convolutional Neural
Networks for Sentence Classification", 2014). A text's probabilities are the mean over all its
windows, weighted by byte length.

The network is trained on a bounded sample and has a few thousand weights, which are serialized in
the task closure. Inference needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from funnelscope.functions.columns import constant_map
from funnelscope.llm.arrays import flatten_bytes, owners, concat_ranges, to_struct_array
from funnelscope.llm.frames import pack_row, unpack_row

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_LETTER_PATTERN = r"\p{L}"
# Pads short windows. This byte never occurs in UTF-8.
_PADDING = 255
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture, sampling limits and training hyperparameters.

    Attributes:
        filters: The number of filters of each width.
        sample_documents: The maximum number of labelled documents to train on, balanced across
            languages where there is enough data.
        sample_windows: The maximum number of windows per document, taken from a random offset.
    """

    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    embedding_size: int = 8
    sample_documents: int = 8_000
    sample_windows: int = 8
    steps: int = 500
    batch_windows: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level convolutional classifier and its weights.

    Attributes:
        embedding: One row per byte value.
        filters: One column per filter, zero-padded to the size of the widest filter.
        output: One column per language.
    """

    languages: tuple[str, ...]
    window_bytes: int
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], settings: TrainingSettings) -> ByteNetwork:
        rng = np.random.default_rng(settings.seed)
        fan_in = np.repeat(settings.widths, settings.filters) * settings.embedding_size
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(0, 0.3, (256, settings.embedding_size)),
            rng.normal(0, fan_in**-0.5, filter_mask.shape) * filter_mask,
            np.zeros(len(fan_in)),
            rng.normal(0, 0.1, (len(fan_in), len(languages))),
            np.zeros(len(languages)),
        )
        return cls(
            tuple(languages), settings.window_bytes, *(np.float32(w) for w in weights)
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def text_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, all zeros for an empty text."""
        data, offsets = flatten_bytes(texts)
        text_indices, starts, lengths = _split_into_windows(offsets, self.window_bytes)
        window_probs = np.empty((len(starts), len(self.languages)), np.float32)
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _read_windows(
                data, starts[batch], lengths[batch], self.window_bytes
            )
            window_probs[batch] = self.window_probabilities(windows)
        totals = [
            np.bincount(text_indices, column * lengths, len(texts))
            for column in window_probs.T
        ]
        return np.column_stack(totals) / np.maximum(np.diff(offsets), 1)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in :attr:`weights`."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        hidden, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)

        # Max pooling backpropagates only to the position of each filter's maximum.
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        max_indices = (max_positions, np.arange(len(labels))[:, None])
        d_filters = np.einsum("wfi,wf->if", inputs[max_indices], d_pooled) * (
            self.filters != 0
        )
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        byte_ids = ngrams[max_indices].ravel()
        d_embedding = np.column_stack(
            [np.bincount(byte_ids, column, 256) for column in d_inputs.T]
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, embeddings and feature maps, each indexed by position and window."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.full(
            (self.window_bytes + width - 1, len(windows)), _PADDING, np.intp
        )
        padded[: self.window_bytes] = windows.T
        ngrams = sliding_window_view(padded, width, axis=0)
        inputs = self.embedding.take(ngrams, axis=0, mode="clip").reshape(
            *ngrams.shape[:2], -1
        )
        feature_maps = inputs.reshape(-1, len(self.filters)) @ self.filters
        return ngrams, inputs, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _split_into_windows(
    offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split all texts into windows and return each window's text index, start and length."""
    counts = -(-np.diff(offsets) // size)
    text_indices = owners(counts)
    starts = offsets[text_indices] + size * concat_ranges(0, counts)
    return text_indices, starts, np.minimum(offsets[text_indices + 1] - starts, size)


def _read_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    positions = np.arange(size)
    windows = data.take(starts[:, None] + positions, mode="clip")
    return np.where(positions < lengths[:, None], windows, np.uint8(_PADDING))


def _sample_training_data(labelled: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Return a stratified ``lang, excerpt`` sample, independent of row order and partitioning."""
    labelled = labelled.select("lang", "text").where(isnotnull("lang"))
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = {
        lang: settings.sample_documents / len(counts) / n for lang, n in counts.items()
    }

    text_hash = xxhash64(lit(settings.seed), "text")
    fraction = constant_map(fractions, "string", "double")[col("lang")]
    is_sampled = shiftrightunsigned(text_hash, 11) / 2**53 < fraction
    size = settings.sample_windows * settings.window_bytes
    start = (
        pmod(text_hash, greatest(octet_length("text") - size + 1, lit(1))).cast("int")
        + 1
    )
    excerpt = col("text").cast("binary").substr(start, lit(size)).alias("excerpt")
    sampled = labelled.where(is_sampled & col("text").rlike(_LETTER_PATTERN)).select(
        "lang", excerpt
    )
    shuffled = sampled.distinct().orderBy(xxhash64("excerpt"), "lang")
    return shuffled.limit(settings.sample_documents).toArrow()


def train_network(
    labelled: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ByteNetwork:
    """Train a network with Adam to predict ``lang`` from ``text``, sampling per ``settings``.

    Rows with a null label or no letters are ignored, and duplicate rows count once. With no usable
    training data, the network has no languages and classifies every text as undetermined.
    """
    sample = _sample_training_data(labelled, settings)
    languages = sorted(set(sample["lang"].to_pylist()))
    network = ByteNetwork.untrained(languages, settings)
    if len(languages) < 2:
        return network

    data, offsets = flatten_bytes(sample["excerpt"])
    text_indices, starts, lengths = _split_into_windows(offsets, settings.window_bytes)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[text_indices]
    rng = np.random.default_rng(settings.seed)
    sample_probs = 1 / np.bincount(labels)[labels] / len(languages)
    batches = rng.choice(
        len(labels), (settings.steps, settings.batch_windows), p=sample_probs
    )

    moments = [
        (np.zeros(weight.shape), np.zeros(weight.shape)) for weight in network.weights
    ]
    for step, batch in enumerate(batches, 1):
        # Randomly truncate about half of the windows so the network also handles short texts.
        crop_lengths = rng.integers(4, 2 * settings.window_bytes, len(batch)).clip(
            max=lengths[batch]
        )
        windows = _read_windows(
            data, starts[batch], crop_lengths, settings.window_bytes
        )
        gradients = network.gradients(windows, labels[batch])
        step_size = settings.learning_rate * (1 - (step - 1) / settings.steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weight, gradient, (mean, mean_square) in zip(
            network.weights, gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            weight -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    return network


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

    Only ``text`` is read. If it is null or has no letters, the language is ``und`` with score 0.
    Ties go to the language that sorts first. Rows are scored independently, including duplicates.
    """
    labels = pa.array([UNDETERMINED, *network.languages])

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(labels)))
        if network.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(
                False
            )
            scores[:, 1:] = (
                network.text_probabilities(texts) * np.asarray(has_letter)[:, None]
            )
        # Round off float32 noise, which varies with a text's position in its batch.
        score = scores.max(axis=1).round(4)
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=score
        )

    prediction = arrow_udf(predict, "lang_pred string, score double")("text")
    return unpack_row(
        pack_row(docs, found=prediction).select("row", "found.*"), "lang_pred", "score"
    )


def filter_languages(
    docs: DataFrame,
    network: ByteNetwork,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. Undetermined texts are always dropped.
    """
    scored = identify_language(pack_row(docs, text=col("text")), network)
    is_allowed = col("lang_pred").isin(
        list(network.languages if languages is None else languages)
    )
    return unpack_row(
        scored.where(is_allowed & (col("score") >= min_score) & (col("score") > 0))
    )
