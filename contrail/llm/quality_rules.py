"""Quality filtering with weak supervision, using only built-in Spark functions.

Each rule is a labeling function that votes good or bad on a text, or abstains. Expectation-maximization estimates each
rule's accuracy from the agreement between rules, without labels (Ratner et al., 2016). Texts are then filtered on the
posterior probability of being good, so a single unreliable rule cannot override the others and reject a text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.expressions import WORD, let, sanitized_text
from contrail.session import cached, checkpoint_aggregate

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filters: the minimum word count, and the maximum percentage of words covered by repeated n-grams.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Doubling the n-gram length three times produces 8-grams.
_DOUBLINGS = (1, 2, 4)
REPEAT_WINDOW = 2 * _DOUBLINGS[-1]

# Priors for the label model, and their weight as a pseudo-count of documents.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_SHARE = 0.7
PRIOR_WEIGHT = 5.0

MAX_ROUNDS = 30
TOLERANCE = 1e-3

_PATTERNS_PER_TASK = 100_000

# A plain word is letters with at most one punctuation mark on either side. A sentence end is a single terminator
# that is not followed by a lowercase letter or another symbol.
_PLAIN_WORD = r"""(?<!\S)[("“«¿¡]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?)"”»]?(?!\S)"""
_SENTENCE_END = r"[.!?](?<![.!?]{2})(?=\s++[\p{Lu}\p{Lo}]|\s*+\z)"

# A word with no letters or digits, such as the pipes and arrows between navigation menu entries.
_SEPARATOR = r"(?<!\S)[^\s\p{L}\p{N}]++(?!\S)"

# Text padded with separators or consecutive duplicate words must not get a good vote for resembling prose.
_NOT_PADDED = "n_separators + n_stutters < 0.2 * n_words"


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over the ``compute_text_metrics`` columns. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# The first two rules detect prose. The rest each detect a single defect and abstain if it is absent.
RULES = (
    Rule(
        "letters",
        "n_letters < 0.7 * word_chars",
        f"n_letters > 0.9 * word_chars AND {_NOT_PADDED}",
    ),
    Rule(
        "plain_words",
        "n_plain_words - n_stutters < 0.6 * n_words",
        f"n_plain_words > 0.8 * n_words AND {_NOT_PADDED}",
    ),
    Rule("fragment", "n_words < 10"),
    Rule("endless_sentences", "n_words > 100 * (n_sentences + 1)"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("separators", "n_separators > 0.2 * n_words"),
    Rule("capitals", "n_capitals > 0.5 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.2 * n_words"),
    Rule("vocabulary", "n_distinct_words < 0.2 * least(n_words, 5000)"),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", "n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good given its ``votes`` array. Abstentions have no effect."""
        prior, *weights = (
            math.log(p / (1 - p)) for p in (self.good_share, *self.accuracies)
        )
        evidence = F.zip_with(votes, F.lit(weights), lambda vote, weight: vote * weight)
        return 1 / (
            1
            + F.exp(
                -F.aggregate(evidence, F.lit(prior), lambda acc, weight: acc + weight)
            )
        )

    def distance(self, other: "LabelModel") -> float:
        """Return the Euclidean distance between the two models' parameters."""
        return math.dist(
            (self.good_share, *self.accuracies), (other.good_share, *other.accuracies)
        )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``votes``, ``p_good``, ``base_failed`` and ``kept`` per row.

    ``base_failed`` flags texts that are too short or too repetitive, including empty and null texts. ``kept`` is true
    for the remaining texts if ``p_good`` is at least ``threshold``. Every row contributes to the fit and gets a result,
    including duplicates and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    return _with_quality_flags(compute_text_metrics(docs), rules, threshold)


def keep_good(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, with their original columns.

    Metrics are computed once and the text is never shuffled.
    """
    metrics_df = docs.select(F.struct("*").alias("row"), _counts())
    return (
        _with_quality_flags(metrics_df, rules, threshold).filter("kept").select("row.*")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text counts available to rules. All counts are 0 for an empty or null text."""
    return docs.select("doc_id", _counts())


def fit_label_model(votes_df: DataFrame, rule_count: int) -> LabelModel:
    """Fit a ``LabelModel`` on the distinct patterns in the ``votes`` column, weighted by frequency."""
    with cached(votes_df.groupBy("votes").count()) as counts_df:
        patterns_df = checkpoint_aggregate(
            counts_df.repartition(1 + counts_df.count() // _PATTERNS_PER_TASK)
        )
    model = LabelModel(PRIOR_GOOD_SHARE, (PRIOR_ACCURACY,) * rule_count)
    for _ in range(MAX_ROUNDS):
        model, previous = _em_step(model, patterns_df), model
        if model.distance(previous) < TOLERANCE:
            break
    return model


def _with_quality_flags(
    metrics_df: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    votes_df = checkpoint_aggregate(metrics_df).withColumn(
        "votes", F.array(*[rule.vote() for rule in rules])
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    p_good = fit_label_model(votes_df, len(rules)).posterior(F.col("votes"))
    scored_df = votes_df.withColumns(
        {
            "p_good": p_good,
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )


def _counts() -> Column:
    """Build a single generator expression that expands to all text metric columns."""

    def build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.aggregate(
                words, F.lit(0), lambda acc, word: acc + F.length(word)
            ),
            "n_symbols": count_chars(r"#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_plain_words": F.regexp_count(text, F.lit(_PLAIN_WORD)),
            "n_separators": F.regexp_count(text, F.lit(_SEPARATOR)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_sentences": F.regexp_count(text, F.lit(_SENTENCE_END)),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_exclamations": count_chars("!"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    def compute_metrics(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
        all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            all_words,
            lambda words: let(
                all_lines, lambda lines: build_metrics_struct(text, words, lines)
            ),
        )

    return F.inline(F.transform(F.array(sanitized_text()), compute_metrics))


def _em_step(model: LabelModel, patterns_df: DataFrame) -> LabelModel:
    """Run one EM iteration: compute each vote pattern's posterior, then re-estimate the model parameters."""

    def smoothed_rate(num: Column, denom: Column, prior: float) -> Column:
        return (F.sum(F.col("count") * num) + PRIOR_WEIGHT * prior) / (
            F.sum(F.col("count") * denom) + PRIOR_WEIGHT
        )

    vote, p_good = F.col("vote"), F.col("p_good")
    posterior_df = patterns_df.withColumn("p_good", model.posterior(F.col("votes")))
    by_rule = posterior_df.select(
        "count", "p_good", F.posexplode("votes").alias("rule", "vote")
    ).groupBy("rule")
    p_correct = F.when(vote == GOOD, p_good).when(vote == BAD, 1 - p_good).otherwise(0)
    # Clamp accuracy to at least 0.5, so a rule can be uninformative but its votes are never inverted.
    accuracy = F.greatest(
        smoothed_rate(p_correct, F.abs(vote), PRIOR_ACCURACY), F.lit(0.5)
    )
    rows = sorted(
        by_rule.agg(
            accuracy,
            smoothed_rate(p_good, F.lit(1), PRIOR_GOOD_SHARE).alias("good_share"),
        ).collect()
    )
    return (
        LabelModel(rows[0].good_share, tuple(accuracy for _, accuracy, _ in rows))
        if rows
        else model
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of length ``REPEAT_WINDOW`` that occurs more than once."""

    def double_ngram_length(ngrams: Column, length: int) -> Column:
        def concat_adjacent(prefixes: Column) -> Column:
            suffixes = F.slice(prefixes, length + 1, F.size(prefixes))
            return F.transform(
                suffixes, lambda suffix, i: F.concat(prefixes[i], F.lit(" "), suffix)
            )

        return let(ngrams, concat_adjacent)

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                F.get(sorted_ngrams, i - 1)["run"], F.get(sorted_ngrams, i + 1)["run"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda ngram, pos: F.struct(ngram.alias("run"), pos.alias("place"))
        )
        repeated_count = let(
            let(F.sort_array(indexed), find_duplicate_positions), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), repeated_count
        ).otherwise(0)

    ngrams = words
    for length in _DOUBLINGS:
        ngrams = double_ngram_length(ngrams, length)
    return let(ngrams, count_repeated_words)
