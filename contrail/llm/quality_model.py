"""Quality scoring with a factorization machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a latent vector, and each pair of features contributes the dot product of their vectors.
The pairwise sum is half the difference between the squared sum and the sum of squares, so scoring is linear in the
number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from contrail.llm.arrays import distinct, group_indices
from contrail.llm.batches import apply_text_udf, broadcast_model, text_slices
from contrail.llm.training import (
    Parameters,
    sample_labelled,
    fit_on_sample,
    sigmoid,
    with_prediction,
)
from contrail.llm.words import Words, hash_word_ngrams, split_words, utf8_bytes
from contrail.operators.sampling import DEFAULT_SEED

THRESHOLD = 0.3

# ASCII character classes whose relative frequencies in a text are used as features.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{}~",
    b"|",
    b" \t",
    b"\n",
)

# Each statistic lies in [0, 1] and is used both as a continuous feature and as a one-hot encoded bin.
NUM_STATISTICS = len(CHARACTER_CLASSES) + 5
NUM_BINS = 8
HASHED_FEATURE_OFFSET = NUM_STATISTICS * (NUM_BINS + 1)


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the intercept, per-feature weights and latent vectors, and the metadata column names."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, the probability that the full text is good, and ``predicted``, 1 at or above ``threshold``.

        Rows are scored independently, without a shuffle. An empty or null text is scored on structure and
        metadata only, and null metadata is treated as its own category.
        """
        return with_prediction(docs, self._score(docs), threshold)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score(docs) >= threshold)

    def quality(self, texts: pa.StringArray, metadata: pa.ListArray) -> pa.Array:
        """Return the quality score of each text."""
        return pa.array(
            sigmoid(
                self.margins(
                    extract_features(texts, metadata, len(self.weights)), len(texts)
                )
            )
        )

    def margins(self, features: Features, num_rows: int) -> np.ndarray:
        """Return the log-odds for each of the ``num_rows`` rows of ``features``."""
        rows, columns, values = features
        vectors = self.factors.take(columns, axis=0) * values[:, None]
        linear = self.weights.take(columns) * values - 0.5 * np.einsum(
            "ij,ij->i", vectors, vectors
        )
        squared_sum = sum(
            np.bincount(rows, component, num_rows) ** 2 for component in vectors.T
        )
        return self.bias + np.bincount(rows, linear, num_rows) + 0.5 * squared_sum

    def _score(self, docs: DataFrame) -> Column:
        model_broadcast = broadcast_model(docs.sparkSession, self)
        return apply_text_udf(
            QualityModel.quality,
            model_broadcast,
            "double",
            _metadata_hashes(docs, self.metadata),
        )


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a ``QualityModel`` to at most ``max_rows`` labelled documents with about ``max_bytes`` of text.

    ``metadata`` lists extra feature columns. Numeric ones are bucketed by order of magnitude; others are categorical.
    """

    metadata: tuple[str, ...] = ()
    max_rows: int = 20_000
    max_bytes: int = 32 << 20
    features: int = 1 << 17
    rank: int = 8
    epochs: int = 5
    rate: float = 0.2
    penalty: float = 1e-3
    seed: int = DEFAULT_SEED

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "quality"
    ) -> QualityModel:
        """Train on the ``docs`` labelled 0 or 1 in ``labels``. If there are none, every score is 0.5."""
        sampled_labels = sample_labelled(docs, labels, label, self.max_rows, self.seed)
        metadata = _metadata_hashes(docs, self.metadata).alias("metadata")
        params = fit_on_sample(
            docs, sampled_labels, self.fit_sample, self.max_bytes, metadata
        )
        if not params:
            return QualityModel(
                0.0,
                np.zeros(self.features),
                np.zeros((self.features, 0)),
                self.metadata,
            )
        return QualityModel(**params, metadata=self.metadata)

    def fit_sample(self, sample: pa.Table) -> Parameters:
        """Fit the model parameters on a table of texts, metadata hashes and labels."""
        examples = []
        for texts, metadata, _ in text_slices(sample.to_batches()):
            rows, columns, values = extract_features(texts, metadata, self.features)
            row_offsets = np.searchsorted(rows, np.arange(1, len(texts)))
            examples += zip(
                np.split(columns, row_offsets),
                np.split(values, row_offsets),
                strict=True,
            )
        return self.descend(examples, sample["label"].to_numpy())

    def descend(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
    ) -> Parameters:
        """Minimize the logistic loss with AdaGrad over sparse ``(columns, values)`` examples."""
        rng = np.random.default_rng(self.seed)
        # Each row holds a feature's weight followed by its latent vector.
        params = rng.normal(0, 0.01, (self.features, 1 + self.rank)).astype(np.float32)
        params[:, 0] = 0
        squared_grads = np.full_like(params, 0.1)
        bias, bias_squared_grads = 0.0, 0.1
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                columns, values = examples[index]
                active_params = params[columns]
                scaled = active_params * values[:, None]
                sums = scaled.sum(axis=0)
                margin = (
                    bias
                    + sums[0]
                    + 0.5 * (sums[1:] @ sums[1:] - np.square(scaled[:, 1:]).sum())
                )
                error = float(sigmoid(margin) - labels[index])
                margin_grads = sums - scaled
                margin_grads[:, 0] = 1
                gradient = (
                    error * margin_grads + self.penalty * active_params
                ) * values[:, None]
                squared_grads[columns] = active_squared_grads = (
                    squared_grads[columns] + gradient**2
                )
                params[columns] = active_params - self.rate * gradient / np.sqrt(
                    active_squared_grads
                )
                bias_squared_grads += error**2
                bias -= self.rate * error / bias_squared_grads**0.5
        return {
            "bias": np.float64(bias),
            "weights": params[:, 0],
            "factors": params[:, 1:],
        }


def extract_features(
    texts: pa.StringArray, metadata: pa.ListArray, num_features: int
) -> Features:
    """Build a sparse row of ``num_features`` columns per text: statistics, bins, and hashed words and metadata."""
    words = split_words(pc.ascii_lower(texts))

    def to_flat_indices(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (
            rows * num_features
            + HASHED_FEATURE_OFFSET
            + (hashes.view(np.uint64) % (num_features - HASHED_FEATURE_OFFSET)).view(
                np.int64
            )
        )

    word_indices, term_counts = np.unique(
        to_flat_indices(words.owners, words.hashes), return_counts=True
    )
    term_frequencies = term_counts / words.counts[word_indices // num_features]
    metadata_indices = to_flat_indices(
        group_indices(pc.list_value_length(metadata).to_numpy()),
        metadata.flatten().to_numpy(),
    )
    statistics = _statistics(
        texts, words, word_indices // num_features, term_frequencies
    )
    statistic_indices = np.arange(len(texts))[:, None] * num_features + np.arange(
        NUM_STATISTICS
    ) * (NUM_BINS + 1)
    bin_indices = (
        statistic_indices
        + 1
        + np.minimum(statistics * NUM_BINS, NUM_BINS - 1).astype(np.int64)
    )
    flat_indices = np.concatenate(
        [word_indices, statistic_indices.ravel(), bin_indices.ravel(), metadata_indices]
    )
    values = np.concatenate(
        [
            np.sqrt(term_frequencies),
            statistics.ravel(),
            np.ones(bin_indices.size + len(metadata_indices)),
        ]
    )
    order = np.argsort(flat_indices, kind="stable")
    return Features(
        *np.divmod(flat_indices[order], num_features), values[order].astype(np.float32)
    )


def _statistics(
    texts: pa.StringArray,
    words: Words,
    word_rows: np.ndarray,
    term_frequencies: np.ndarray,
) -> np.ndarray:
    """Compute character class ratios, text length, word length and repetition. Square roots spread out small ratios."""
    num_texts, (data, offsets) = len(texts), utf8_bytes(texts)
    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words.counts, 1)
    histogram = np.bincount(
        group_indices(np.diff(offsets)) * 256 + data, minlength=num_texts * 256
    ).reshape(num_texts, 256)
    hashes, text_indices = hash_word_ngrams(words.hashes, words.owners, (0, 1, 2))
    distinct_trigrams = np.bincount(
        distinct(text_indices << 40 | (hashes >> 24).view(np.int64)) >> 40,
        minlength=num_texts,
    )
    columns = [
        *(
            np.sqrt(histogram[:, list(char_class)].sum(axis=1) / byte_counts)
            for char_class in CHARACTER_CLASSES
        ),
        np.log2(word_counts) / 16,
        np.log2(byte_counts / word_counts) / 5,
        np.bincount(word_rows, minlength=num_texts) / word_counts,
        np.sqrt(np.bincount(word_rows, term_frequencies**2, num_texts)),
        (np.maximum(words.counts - 2, 0) - distinct_trigrams) / word_counts,
    ]
    return np.stack(columns, axis=1).clip(0, 1)


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(name) * F.floor(
                F.log2(1 + F.abs(F.col(name).cast("double")))
            )
        return F.col(name).cast("string")

    return F.array(
        *[F.xxhash64(F.lit(name), to_category(name)) for name in map(str, column_names)]
    ).cast("array<long>")
