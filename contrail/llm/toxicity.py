"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., 2013).

Features are hashed word n-grams and skip-grams, each with its own learning rate. L1 regularization leaves nearly all
weights at exactly zero, so the model is small enough to broadcast.

A text has thousands of features, but only a few signal toxicity. Each feature's value is therefore its log-count ratio
between the classes (Wang and Manning, 2012), which keeps the many noisy features from overfitting a few examples.
That value is scaled by a length-normalized log term frequency, so an insult weighs more in a short text than in a
long one, and more when it is repeated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from contrail.llm.arrays import KeyIndex, distinct, mix64
from contrail.llm.batches import apply_text_udf, broadcast_model, text_slices
from contrail.llm.training import (
    Parameters,
    sample_labelled,
    fit_on_sample,
    sigmoid,
    with_prediction,
)
from contrail.llm.words import Words, hash_word_ngrams, hash_strings, split_terms
from contrail.operators.sampling import DEFAULT_SEED

THRESHOLD = 0.7

# Unigrams, bigrams, and skip-grams with a gap of one or two words.
NGRAM_PATTERNS = ((0,), (0, 1), (0, 2), (0, 3))

# Word prefixes of these lengths act as stems, so the model generalizes to other forms of a word.
STEM_LENGTHS = (4, 6)

FEATURE_BITS = 32

# Cap on the word count used to normalize term frequencies, so a long text cannot dilute an insult.
PASSAGE_WORDS = 100

# Smoothing added to every text's word count, so a single word cannot dominate a very short text.
PRIOR_WORDS = 20


class Example(NamedTuple):
    """A text's sparse feature vector, with unique coordinates."""

    coordinates: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted active feature hashes, their log term frequency weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (the probability that the whole text is toxic) and ``predicted`` (1 if ``score >= threshold``).

        Rows are scored independently, without a shuffle. An empty or null text is scored from the intercept alone.
        """
        model_broadcast = broadcast_model(docs.sparkSession, self)
        return with_prediction(
            docs,
            apply_text_udf(ToxicityModel.toxicity, model_broadcast, "double"),
            threshold,
        )

    def toxicity(self, texts: pa.StringArray) -> pa.Array:
        """Return the toxicity probability of each text."""
        terms = split_terms(texts)
        margins = np.full(len(texts), self.bias, float)
        for features, text_indices in hashed_features(terms):
            matched, feature_indices = self._index.find(features)
            text_indices, feature_indices, log_tf = log_term_frequencies(
                text_indices[matched], feature_indices, terms.counts
            )
            margins += np.bincount(
                text_indices, self.weights[feature_indices] * log_tf, len(texts)
            )
        return pa.array(sigmoid(margins))

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.features)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityModel`` on at most ``max_rows`` labelled documents and about ``max_bytes`` of text.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Features that occur in
    fewer than ``min_documents`` sampled documents are dropped. See ``feature_values`` for the other settings.
    """

    max_rows: int = 20_000
    max_bytes: int = 32 << 20
    epochs: int = 8
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    min_documents: int = 2
    prior_documents: float = 10.0
    harmless_scale: float = 0.5
    seed: int = DEFAULT_SEED

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Train on the ``docs`` labelled 0 or 1 in ``labels``. With no labelled documents, every score is 0.5."""
        sample_df = sample_labelled(docs, labels, label_col, self.max_rows, self.seed)
        parameters = fit_on_sample(docs, sample_df, self.fit_sample, self.max_bytes)
        return (
            ToxicityModel(**parameters)
            if parameters
            else ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), 0.0)
        )

    def fit_sample(self, sample: pa.Table) -> Parameters:
        """Fit on a table of texts and labels and return the model parameters."""
        examples = [
            example
            for texts, _ in text_slices(sample.to_batches())
            for example in _hashed_examples(texts)
        ]
        index = KeyIndex(_common_features(examples, self.min_documents))
        bias_index = len(index.keys)
        for i, (features, log_tf) in enumerate(examples):
            matched, feature_indices = index.find(features)
            coordinates = np.append(feature_indices, bias_index).astype(np.int32)
            examples[i] = Example(
                coordinates, np.append(log_tf[matched], np.float16(1))
            )
        labels = sample["label"].to_numpy()
        scales = self.feature_values(examples, labels, bias_index + 1)
        scales[bias_index] = 1.0
        weights = self.follow_leader(examples, labels, scales) * scales
        active = np.flatnonzero(weights[:bias_index])
        return {
            "features": index.keys[active],
            "weights": weights[active],
            "bias": weights[bias_index],
        }

    def feature_values(
        self, examples: list[Example], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Return the magnitude of each feature's log-count ratio between the two classes.

        Both classes are smoothed with a pseudocount of ``prior_documents``. Harmless words rarely offset an
        insult, so features that favour the harmless class are multiplied by ``harmless_scale``.
        """
        counts = np.zeros((2, num_features))
        for (coordinates, log_tf), label in zip(examples, labels, strict=True):
            counts[int(label > 0), coordinates] += log_tf
        totals = counts.sum(axis=1, keepdims=True) + 1
        log_harmless, log_toxic = np.log(
            counts * (totals.sum() / totals) + self.prior_documents
        )
        return np.maximum(
            log_toxic - log_harmless, self.harmless_scale * (log_harmless - log_toxic)
        )

    def follow_leader(
        self, examples: list[Example], labels: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Run FTRL-Proximal on the examples, multiplying each feature by its scale, and return the weights."""
        z = np.zeros(len(scales))
        grad_sq_sum = np.zeros(len(scales))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                coordinates = examples[i].coordinates.astype(np.int64)
                scaled_values = scales[coordinates] * examples[i].values
                prev_z = z[coordinates]
                prev_grad_sq_sum = grad_sq_sum[coordinates]
                weights = self._weights(prev_z, prev_grad_sq_sum)
                gradient = (
                    sigmoid((weights * scaled_values).sum()) - labels[i]
                ) * scaled_values
                sigma = (
                    np.sqrt(prev_grad_sq_sum + gradient**2) - np.sqrt(prev_grad_sq_sum)
                ) / self.alpha
                z[coordinates] = prev_z + gradient - sigma * weights
                grad_sq_sum[coordinates] = prev_grad_sq_sum + gradient**2
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def hashed_features(terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the 32-bit hash and text index of every occurrence."""
    for pattern in NGRAM_PATTERNS:
        hashes, text_indices = hash_word_ngrams(terms.hashes, terms.owners, pattern)
        yield hashes.astype(np.uint32), text_indices
    for length in STEM_LENGTHS:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(terms.values, 0, length))
        yield mix64(stem_hashes + np.uint64(length)).astype(np.uint32), terms.owners


def log_term_frequencies(
    text_indices: np.ndarray, features: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (text index, feature) pairs with ``log1p`` of their length-normalized counts."""
    pairs, counts = np.unique(
        text_indices << FEATURE_BITS | features, return_counts=True
    )
    text_indices = pairs >> FEATURE_BITS
    lengths = np.minimum(word_counts, PASSAGE_WORDS) + PRIOR_WORDS
    return (
        text_indices,
        pairs.astype(np.uint32),
        np.log1p(PASSAGE_WORDS * counts / lengths[text_indices]),
    )


def _hashed_examples(texts: pa.StringArray) -> Iterator[Example]:
    terms = split_terms(texts)
    features, text_indices = map(
        np.concatenate, zip(*hashed_features(terms), strict=True)
    )
    text_indices, features, log_tf = log_term_frequencies(
        text_indices, features, terms.counts
    )
    split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
    # The whole sample must fit in one task's memory, and float16's three significant digits suffice for training.
    return map(
        Example,
        np.split(features, split_points),
        np.split(log_tf.astype(np.float16), split_points),
    )


def _common_features(examples: list[Example], min_documents: int) -> np.ndarray:
    features = np.concatenate([example.coordinates for example in examples])
    features.sort()
    shifted = features[min_documents - 1 :]
    return distinct(shifted[shifted == features[: len(shifted)]])
