"""Document scoring with a probabilistic suffix tree trained on the whole corpus.

The root of the tree is the add-one smoothed distribution over the full vocabulary. The vocabulary and contexts grow
with the corpus, so they stay in DataFrames. A text's score is a sum over its n-grams: the terms of the most frequent
(hot) n-grams are broadcast to every task, and all other terms are looked up in the shards of the tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from contrail.llm.arrays import GOLDEN_GAMMA, to_list_array
from contrail.llm.batches import broadcast_model, text_slices, select_text_and_id
from contrail.llm.runs import (
    COUNT_SLICE_BYTES,
    Sieve,
    StringIndex,
    SymbolTable,
    TextNgrams,
    frequent_ngrams,
    hash_suffixes,
    suffix_indices,
    sum_over_suffixes,
    tokenize,
)
from contrail.llm.shards import (
    BUNDLE_FIELDS,
    NGRAMS_PER_SHARD,
    SUM_FIELDS,
    TABLE_FIELDS,
    TERMS,
    bundle_ngrams,
    lookup_term_sums,
)
from contrail.llm.suffix_tree import grow_tree, next_level
from contrail.llm.words import split_words
from contrail.session import materialize, releasing_shuffles
from contrail.sources.files import Store, interim_tables

# Limits on the number of tokens that get a short symbol and of n-grams that are broadcast. Neither affects scores.
CODED_TOKENS = 100_000
MAX_HOT_NGRAMS = 500_000

# Each row holds either a text slice's sums over its hot n-grams, or a bundle of its lookup requests for one shard.
_PARTIAL_SCORES_SCHEMA = pa.schema(
    BUNDLE_FIELDS
    | SUM_FIELDS
    | dict.fromkeys(("doc_id", "n_tokens"), pa.list_(pa.int64()))
)
_TOTALS_SCHEMA = (
    "doc_id long, n_tokens long, n_known double, log_counts double, lift double"
)


@dataclass(frozen=True)
class _HotPart:
    """The broadcast part of the model: hot n-grams, their term ``totals`` including suffixes, and a membership filter.

    Unigrams (``tokens``) come first, and each ``longer`` n-gram is keyed by the indices of its suffix and first token.
    All other n-grams are rare. They are sharded by their shortest rare suffix, so frequent suffixes cannot cause skew.
    """

    symbols: SymbolTable
    depth: int
    sieve: Sieve
    tokens: pa.StringArray
    longer: np.ndarray
    totals: np.ndarray
    shards: int

    @classmethod
    def of(cls, terms: DataFrame, symbols: SymbolTable, depth: int) -> "_HotPart":
        hot = _most_common(terms, MAX_HOT_NGRAMS).sort_by(
            [("n_known", "descending"), ("count", "descending")]
        )
        ngrams = hot["run"].combine_chunks().cast(pa.string())
        n_tokens = int(hot["n_known"].to_numpy().sum())
        tokens = ngrams.take(np.arange(n_tokens))
        suffixes = suffix_indices(ngrams, StringIndex(ngrams))
        first_tokens = StringIndex(tokens).places(
            pc.list_element(pc.split_pattern(ngrams[n_tokens:], " ", max_splits=1), 0)
        )
        totals = sum_over_suffixes(
            np.array([hot[name].to_numpy() for name in TERMS]), suffixes
        )
        num_shards = (terms.count() - len(ngrams)) // NGRAMS_PER_SHARD + 1
        return cls(
            symbols,
            depth,
            Sieve.of(terms),
            tokens,
            _pair_key(suffixes[n_tokens:], first_tokens),
            totals,
            num_shards,
        )

    @cached_property
    def _token_index(self) -> StringIndex:
        return StringIndex(self.tokens)

    @cached_property
    def _longer_index(self) -> pd.Index:
        return pd.Index(self.longer)

    def partial_scores(
        self, texts: pa.StringArray
    ) -> tuple[dict[str, np.ndarray], dict[str, pa.Array]]:
        """Return per-text sums over hot n-grams, and lookup requests for the longest rare candidate at each token.

        The tree contains every suffix of its n-grams, so the search at a token stops at the first n-gram that the
        membership filter rejects.
        """
        text_ngrams = TextNgrams(texts, self.symbols)
        lengths = range(1, self.depth + 2)
        tokens = text_ngrams.places(self._token_index)
        hot_indices, hot_length = self._longest_hot(
            tokens, np.arange(len(tokens)), text_ngrams.preceding + 1
        )
        sums = [
            np.add.reduceat(total.take(hot_indices), text_ngrams.tokens.offsets[:-1])
            for total in self.totals
        ]
        longest = hot_length.copy()
        shard_ids = np.zeros(len(tokens), np.min_scalar_type(self.shards))
        for length in lengths:
            ends = np.flatnonzero((longest == length - 1) & text_ngrams.fits(length))
            ends = ends[self.sieve.passes(text_ngrams.hashes(length).take(ends))]
            longest[ends] = length
            shortest_rare_ends = ends[hot_length.take(ends) == length - 1]
            shard_ids[shortest_rare_ends] = self._shard(
                text_ngrams.hashes(length).take(shortest_rare_ends)
            )
        longest[longest == hot_length] = 0
        ends_by_length = {
            length: np.flatnonzero(longest == length) for length in lengths
        }
        ngrams = pa.concat_arrays(
            [
                text_ngrams.written(length, ends)
                for length, ends in ends_by_length.items()
            ]
        )
        ends = np.concatenate([*ends_by_length.values()])
        text_indices = text_ngrams.tokens.owners.take(ends).astype(np.int32)
        hot_sums = {
            "owner": np.arange(len(texts), dtype=np.int32),
            "n_tokens": text_ngrams.tokens.counts,
            **dict(zip(TERMS, sums)),
        }
        return hot_sums, bundle_ngrams(
            np.argsort(text_indices, kind="stable"),
            shard_ids.take(ends),
            ngrams,
            owner=text_indices,
        )

    def rare_terms(
        self, ngrams: pa.StringArray, *terms: pa.Array
    ) -> dict[str, pa.Array]:
        """Select the tree's rare ``ngrams`` and bundle them by shard with their ``terms``."""
        symbols = split_words(ngrams)
        tokens = self._token_index.places(symbols.values)
        _, hot_length = self._longest_hot(
            tokens, symbols.offsets[1:] - 1, symbols.counts
        )
        shard_ids = self._shard(hash_suffixes(symbols, hot_length + 1))
        values = {name: term.to_numpy() for name, term in zip(TERMS, terms)}
        return bundle_ngrams(
            np.flatnonzero(hot_length < symbols.counts), shard_ids, ngrams, **values
        )

    def _longest_hot(
        self, tokens: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and length of the longest hot n-gram within ``max_lengths`` at each end, or -1 and 0."""
        indices = tokens.take(ends)
        lengths = (indices >= 0).astype(np.int32)
        active = np.flatnonzero(indices >= 0)
        for lookback in range(1, self.depth + 1):
            active = active[max_lengths.take(active) > lookback]
            matches = self._longer_index.get_indexer(
                _pair_key(
                    indices.take(active), tokens.take(ends.take(active) - lookback)
                )
            )
            active = active[matches >= 0]
            indices[active], lengths[active] = (
                matches[matches >= 0] + len(self.tokens),
                lookback + 1,
            )
        return indices, lengths

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.shards >> 32).view(np.int64)


def _pair_key(suffixes: np.ndarray, first_tokens: np.ndarray) -> np.ndarray:
    """Return a unique, well-mixed 64-bit key for each pair of indices, including -1."""
    return ((suffixes << 32) + first_tokens).view(np.uint64) * GOLDEN_GAMMA


@dataclass(frozen=True)
class TextModel:
    """A suffix tree, a ``vocabulary`` with the count of each ``token``, and the total and distinct token counts.

    ``tree`` holds the ``count``, ``other_lift`` and ``listed_lift`` of every n-gram (``run``) that affects a score,
    including unigrams. N-grams are encoded with ``symbols``, and contexts have at most ``depth`` tokens.
    """

    tree: DataFrame
    symbols: SymbolTable
    depth: int
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

        Both scores are the log10 probability of the whole text including its end token: ``base_score`` uses only the
        root, and ``score`` conditions each token on its longest retained context. An empty or null text has only the
        end token. Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are
        ignored. At most one n-gram is shuffled per token, and none when the hot n-grams fully determine its term.
        """
        is_unigram = (~F.col("run").contains(" ")).cast("double")
        log_counts = is_unigram * F.log10(F.col("count") + 1)
        lift = F.col("other_lift") + F.col("listed_lift")
        terms = self.tree.withColumns(
            {"n_known": is_unigram, "log_counts": log_counts, "lift": lift}
        )
        hot_broadcast = broadcast_model(
            docs.sparkSession,
            _HotPart.of(terms.select("run", "count", *TERMS), self.symbols, self.depth),
        )
        partial_scores = _partial_scores(docs, hot_broadcast)
        is_request = F.col("shard").isNotNull()
        requests = partial_scores.where(is_request).select(
            "slice", "shard", "runs", "n_bytes", "owner"
        )
        hot_sums = partial_scores.where(~is_request).drop(*BUNDLE_FIELDS)
        rare_sums = lookup_term_sums(requests, _rare_terms(terms, hot_broadcast))
        by_slice = hot_sums.unionByName(rare_sums, allowMissingColumns=True).groupBy(
            "slice"
        )
        totals = by_slice.applyInArrow(_text_totals, _TOTALS_SCHEMA)
        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            self.train_tokens + self.distinct_tokens + 1
        )
        scores = [
            base_score.alias("base_score"),
            (base_score + F.col("lift")).alias("score"),
        ]
        return totals.select(
            "doc_id", "n_tokens", F.col("n_known").cast("long"), *scores
        )


@dataclass(frozen=True)
class TextModelTrainer:
    """Counts n-grams over a whole corpus and builds a suffix tree with contexts of up to ``max_depth`` tokens.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    See ``suffix_tree`` for the other settings.
    """

    max_depth: int = 3
    min_count: int = 8
    smoothing: float = 20.0
    min_divergence: float = 2.0

    def fit(self, docs: DataFrame) -> TextModel:
        """Train on every row, including duplicates. A model trained on empty input scores every text as 0."""
        with releasing_shuffles(docs.sparkSession), interim_tables(
            docs.sparkSession, "runs"
        ) as store:
            return self._fit(select_text_and_id(docs).select("text"), store)

    def _fit(self, texts: DataFrame, store: Store) -> TextModel:
        partial_counts = texts.mapInArrow(_token_counts, "token string, count long")
        vocabulary = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        total_tokens, distinct_tokens = vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        top_tokens = _most_common(vocabulary, CODED_TOKENS).sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        symbols = SymbolTable(top_tokens["token"].combine_chunks().cast(pa.string()))
        parts = store(_to_unigrams(vocabulary, symbols))
        root = parts.withColumn(
            "probability", (F.col("count") + 1) / (total_tokens + distinct_tokens + 1)
        )
        level = root.where(F.col("count") >= self.min_count)
        levels = []
        for depth in range(1, self.max_depth + 1):
            if level.isEmpty():
                break
            longer_ngrams = frequent_ngrams(
                texts, symbols, level, depth + 1, self.min_count, total_tokens
            )
            level = store(next_level(longer_ngrams, level, depth, self.smoothing))
            levels.append(level)
        for part in grow_tree(levels, self.smoothing, self.min_divergence, store):
            parts = parts.unionByName(part, allowMissingColumns=True)
        lifts = [
            (F.sum(name) if levels else F.lit(0.0)).alias(name)
            for name in ("other_lift", "listed_lift")
        ]
        tree = materialize(
            parts.groupBy("run", "count").agg(*lifts).fillna(0), "suffix_tree"
        )
        return TextModel(
            tree, symbols, len(levels), vocabulary, total_tokens, distinct_tokens
        )


def _partial_scores(docs: DataFrame, hot_broadcast: Broadcast) -> DataFrame:
    """Return ``_PARTIAL_SCORES_SCHEMA`` rows. Each text is keyed by ``slice`` and ``owner``, its index in the slice."""

    def score_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, doc_ids, row_ids in text_slices(batches):
            sums, requests = hot_broadcast.value.partial_scores(texts)
            arrays = {
                name: to_list_array(pa.array(values), [len(texts)])
                for name, values in sums.items()
            }
            for columns in (
                arrays | {"doc_id": to_list_array(doc_ids, [len(texts)])},
                requests,
            ):
                num_rows = len(columns["owner"])
                null_columns = {
                    field.name: pa.nulls(num_rows, field.type)
                    for field in _PARTIAL_SCORES_SCHEMA
                }
                yield pa.record_batch(
                    null_columns | columns | {"slice": pa.repeat(row_ids[0], num_rows)}
                )

    indexed_docs = select_text_and_id(docs).withColumn(
        "row", F.monotonically_increasing_id()
    )
    # Materializing keeps slice ids stable across task retries, so document ids may be duplicated or skewed.
    return materialize(
        indexed_docs.mapInArrow(
            score_slices, from_arrow_schema(_PARTIAL_SCORES_SCHEMA)
        ),
        "partial_scores",
    )


def _rare_terms(terms: DataFrame, hot_broadcast: Broadcast) -> DataFrame:
    def bundle_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in text_slices(batches):
            yield pa.record_batch(hot_broadcast.value.rare_terms(*columns))

    return terms.select("run", *TERMS).mapInArrow(
        bundle_by_shard, from_arrow_schema(pa.schema(TABLE_FIELDS))
    )


def _text_totals(parts: pa.Table) -> pa.Table:
    """Aggregate one slice's hot n-gram sums and shard lookup results into one row per text."""
    text_indices = pc.list_flatten(parts["owner"]).to_numpy()
    sums = {
        name: np.bincount(text_indices, pc.list_flatten(parts[name]).to_numpy())
        for name in TERMS
    }
    return pa.table(
        {name: pc.list_flatten(parts[name]) for name in ("doc_id", "n_tokens")} | sums
    )


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in text_slices(batches, COUNT_SLICE_BYTES):
        yield pa.record_batch(
            pc.value_counts(tokenize(texts).values).flatten(), ["token", "count"]
        )


def _to_unigrams(vocabulary: DataFrame, symbols: SymbolTable) -> DataFrame:
    """Encode each token as a unigram in the ``run`` column, with its ``count``."""
    symbols_broadcast = broadcast_model(vocabulary.sparkSession, symbols)

    def encode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in text_slices(batches):
            yield pa.record_batch(
                {"run": symbols_broadcast.value.of(tokens), "count": counts}
            )

    return vocabulary.mapInArrow(encode_tokens, "run string, count long")


def _most_common(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest ``count``. Tied rows are kept or dropped together."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("rows"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) > max_rows
    ]
    return counts.where(F.col("count") > int(excluded_counts.max(initial=0))).toArrow()
