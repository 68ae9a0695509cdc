"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

Emission scores come from a word's affixes, character n-grams and lexicon entries, while learned transition scores model
how likely a text is to switch languages. This segments mixed-language text into single-language spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import (
    KeyIndex,
    to_list_array,
    distinct,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
)
from contrail.llm.batches import apply_text_udf, broadcast_model, text_slices
from contrail.llm.chains import forward_backward
from contrail.llm.training import Parameters, sample_per_label, fit_on_sample
from contrail.llm.words import (
    Words,
    hash_word_ngrams,
    hash_strings,
    split_terms,
    utf8_bytes,
)
from contrail.operators.sampling import DEFAULT_SEED

UNDETERMINED = "und"

AFFIX_LENGTHS = (1, 2, 3)
NGRAM_LENGTHS = (1, 2, 3)

_RESULT_SCHEMA = "lang string, score double, stretches array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF language identifier with ``weights[language, feature]``, ``transitions[language, next language]`` and a lexicon.

    The lexicon maps the sorted hashes of common words to a hash of the set of languages in which each word is common.
    """

    languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_entries: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``stretches`` columns based on each full text, without a shuffle.

        ``lang_pred`` is the language with the highest expected fraction of words, with ties broken alphabetically, and
        ``score`` is that fraction. ``stretches`` lists the spans of words that share a most likely language. A word is
        a sequence of letters, digits and accents with at least one letter. Null texts and texts without words get
        ``und``, a score of 0 and no spans, as do all texts if the model has no languages.
        """
        broadcast = broadcast_model(docs.sparkSession, self)
        scored = docs.withColumn(
            "lang_pred",
            apply_text_udf(LanguageModel.languages_of, broadcast, _RESULT_SCHEMA),
        )
        result = F.col("lang_pred")
        return scored.withColumns(
            {
                "lang_pred": result.lang,
                "score": result.score,
                "stretches": result.stretches,
            }
        )

    def languages_of(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the predicted language, score and language spans for each text."""
        words = _words_with_letters(texts)
        names = pa.array([*self.languages.tolist(), UNDETERMINED])
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        labels = starts = np.zeros(0, np.int64)
        if len(words.values) and len(self.languages):
            is_first = np.diff(words.owners, prepend=-1) > 0
            marginals = self.word_probabilities(words.values, is_first)
            expected_counts = np.stack(
                [np.bincount(words.owners, row, len(texts)) for row in marginals]
            )
            best = np.where(words.counts > 0, expected_counts.argmax(axis=0), best)
            score = np.minimum(
                expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1
            )
            labels = marginals.argmax(axis=0)
            starts = np.flatnonzero(is_first | (np.diff(labels, prepend=-1) != 0))
        owners = words.owners[starts]
        fields = [
            names.take(labels[starts]),
            starts - words.offsets[owners],
            np.diff(starts, append=len(labels)),
        ]
        spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
        spans_by_text = to_list_array(spans, np.bincount(owners, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [names.take(best), score, spans_by_text], ["lang", "score", "stretches"]
        )

    def word_probabilities(
        self, words: pa.StringArray, is_first: np.ndarray
    ) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on all words in its text."""
        encoded = words.dictionary_encode()
        scores = self.emissions(
            *self.features(encoded.dictionary), len(encoded.dictionary)
        )
        return forward_backward(
            scores.take(encoded.indices, axis=1), self.transitions, is_first
        ).marginals

    def features(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Extract hashed features from ``words``, returning each feature's column in ``weights`` and its word index."""
        hashes, word_indices = map(
            np.concatenate, zip(*self._feature_hashes(words), strict=True)
        )
        return (hashes & np.uint64(self.weights.shape[1] - 1)).view(
            np.int64
        ), word_indices

    def emissions(
        self, feature_ids: np.ndarray, word_indices: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Sum feature weights into an emission score for each language and word."""
        return np.stack(
            [
                np.bincount(word_indices, row.take(feature_ids), num_words)
                for row in self.weights
            ]
        )

    def _feature_hashes(
        self, words: pa.StringArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_indices = np.arange(len(words))
        for length in AFFIX_LENGTHS:
            yield mix64(
                hash_strings(pc.utf8_slice_codeunits(words, 0, length))
                + np.uint64(length)
            ), word_indices
            yield mix64(
                hash_strings(pc.utf8_slice_codeunits(words, -length))
                - np.uint64(length)
            ), word_indices
        code_points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_hashes = mix64(code_points.astype(np.uint64))
        owners = group_indices(pc.utf8_length(words).to_numpy())
        for length in NGRAM_LENGTHS:
            yield hash_word_ngrams(char_hashes, owners, range(length))
        matched_indices, positions = self._lexicon_index.find(hash_strings(words))
        yield self.lexicon_entries[positions], matched_indices

    @cached_property
    def _lexicon_index(self) -> KeyIndex:
        return KeyIndex(self.lexicon)


@dataclass(frozen=True)
class LanguageTrainer:
    """Fits a ``LanguageModel`` on a sample of at most ``max_rows_per_language`` documents per language and about
    ``max_bytes`` of text in total. Words longer than ``max_word_bytes`` are excluded from training.

    Each document has a single label, so mixed-language training texts are synthesized by concatenating document spans
    averaging ``mean_stretch`` words. AdaGrad runs for ``steps`` iterations with ``stretches_per_step`` spans each.
    """

    max_rows_per_language: int = 1000
    max_bytes: int = 32 << 20
    max_word_bytes: int = 1000
    feature_bits: int = 16
    lexicon_size: int = 200
    mean_stretch: int = 12
    stretches_per_step: int = 256
    steps: int = 150
    rate: float = 0.05
    transition_rate: float = 0.5
    seed: int = DEFAULT_SEED

    def fit(self, docs: DataFrame, label_col: str = "lang") -> LanguageModel:
        """Fit a model on the language labels in ``label_col``. Rows with no label, no ID or no words are ignored."""
        sample = sample_per_label(
            docs, label_col, self.max_rows_per_language, self.seed
        )
        return LanguageModel(
            **fit_on_sample(docs, sample, self.fit_sample, self.max_bytes)
            or self._untrained({})
        )

    def fit_sample(self, sample: pa.Table) -> Parameters:
        """Fit model parameters to a table of texts and labels by gradient ascent on the conditional log-likelihood."""
        words_by_lang = _words_by_language(sample, self.max_word_bytes)
        parameters = self._untrained(words_by_lang)
        if not words_by_lang:
            return parameters
        model = LanguageModel(**parameters)
        rng = np.random.default_rng(self.seed)
        words = pa.concat_arrays(words_by_lang.values())
        sizes = np.array([len(arr) for arr in words_by_lang.values()])
        # Each word has dozens of features but only one transition, so transitions need a higher learning rate.
        trainable = (model.weights, model.transitions)
        learning_rates = (self.rate, self.transition_rate)
        grad_sq_sums = [np.ones_like(param) for param in trainable]
        for _ in range(self.steps):
            languages = rng.integers(len(sizes), size=self.stretches_per_step)
            lengths = rng.integers(
                1, 2 * self.mean_stretch, size=self.stretches_per_step
            )
            labels = np.repeat(languages, lengths)
            positions = (
                group_offsets(sizes)[labels]
                + concat_ranges(rng.integers(sizes[languages]), lengths) % sizes[labels]
            )
            grads = likelihood_gradient(model, words.take(positions), labels)
            for param, grad_sq_sum, grad, rate in zip(
                trainable, grad_sq_sums, grads, learning_rates, strict=True
            ):
                grad_sq_sum += grad**2
                param += rate * grad / np.sqrt(grad_sq_sum)
        return parameters

    def _untrained(self, words_by_lang: dict[str, pa.StringArray]) -> Parameters:
        """Return initial parameters: zero weights and a lexicon of each language's most frequent words."""
        top_hashes = []
        for words in words_by_lang.values():
            hashes, counts = np.unique(hash_strings(words), return_counts=True)
            top_hashes.append(
                hashes[np.argsort(-counts, kind="stable")[: self.lexicon_size]]
            )
        lexicon = distinct(np.concatenate([np.zeros(0, np.uint64), *top_hashes]))
        entries = np.ones(len(lexicon), np.uint64)
        for hashes in top_hashes:
            entries = mix64(entries + np.isin(lexicon, hashes))
        return {
            "languages": np.array(list(words_by_lang), str),
            "weights": np.zeros((len(words_by_lang), 1 << self.feature_bits)),
            "transitions": np.zeros((len(words_by_lang), len(words_by_lang))),
            "lexicon": lexicon,
            "lexicon_entries": entries,
        }


def likelihood_gradient(
    model: LanguageModel, words: pa.StringArray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the weight and transition gradients for one labelled text, as observed minus expected feature counts."""
    encoded = words.dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    feature_ids, word_indices = model.features(encoded.dictionary)
    scores = model.emissions(feature_ids, word_indices, vocab_size)[:, vocab_ids]
    expected = forward_backward(scores, model.transitions, np.arange(len(words)) == 0)
    observed = np.eye(len(model.languages))[:, labels]
    word_grads = [
        np.bincount(vocab_ids, row, vocab_size) for row in observed - expected.marginals
    ]
    weight_grads = np.stack(
        [
            np.bincount(feature_ids, row[word_indices], model.weights.shape[1])
            for row in word_grads
        ]
    )
    return weight_grads, observed[:, :-1] @ observed[:, 1:].T - expected.steps


def _words_with_letters(texts: pa.StringArray) -> Words:
    terms = split_terms(texts)
    has_letter = pc.utf8_is_alpha(terms.values).to_numpy(zero_copy_only=False)
    non_alpha = np.flatnonzero(~has_letter)
    has_letter[non_alpha] = pc.match_substring_regex(
        terms.values.take(non_alpha), r"\pL"
    ).to_numpy(zero_copy_only=False)
    return terms.only(has_letter)


def _words_by_language(
    sample: pa.Table, max_word_bytes: int
) -> dict[str, pa.StringArray]:
    words_by_lang = {}
    for language in sorted(sample["label"].unique().to_pylist()):
        batches = sample.filter(pc.equal(sample["label"], language)).to_batches()
        words = pa.concat_arrays(
            [_words_with_letters(texts).values for texts, _ in text_slices(batches)]
        )
        words_by_lang[language] = words.filter(
            pc.less_equal(pc.binary_length(words), max_word_bytes)
        )
    return {language: words for language, words in words_by_lang.items() if len(words)}
