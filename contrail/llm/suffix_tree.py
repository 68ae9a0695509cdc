"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996), stored as tables with one level per length.

A context's parent is the context without its oldest token. A lift is the log10 ratio of a token's probability given a
context to its probability given the parent. The parent of a retained context is always retained, so adding the lifts of
all retained contexts preceding a token to its root log probability gives its log probability under the longest one.
"""

import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.files import Store


def next_level(
    ngrams_df: DataFrame, prev_level_df: DataFrame, depth: int, smoothing: float
) -> DataFrame:
    """Compute the ``probability`` of each n-gram's last token given its ``context`` of ``depth`` tokens.

    ``ngrams_df`` has the columns ``run`` and ``count``, and ``prev_level_df`` is the previous tree level. In the
    result, ``seen`` is the context's count and ``inherited`` is the token's probability under the parent context.
    Counts are smoothed with ``smoothing`` pseudo-counts from the parent distribution.
    """
    contexts_df = prev_level_df.select(
        F.col("run").alias("context"), F.col("count").alias("seen")
    )
    suffixes_df = prev_level_df.select(
        F.col("run").alias("suffix"), F.col("probability").alias("inherited")
    )
    joined_df = ngrams_df.join(
        suffixes_df, F.substring_index("run", " ", -depth) == F.col("suffix")
    ).drop("suffix")
    joined_df = joined_df.join(
        contexts_df, F.substring_index("run", " ", depth) == F.col("context")
    )
    return joined_df.withColumn(
        "probability",
        _smoothed_probability(F.col("count"), F.col("inherited"), smoothing),
    )


def grow_tree(
    levels: Sequence[DataFrame], smoothing: float, min_divergence: float, store: Store
) -> Iterator[DataFrame]:
    """Yield the pruned tree as DataFrames with ``run``, ``count`` and either ``other_lift`` or ``listed_lift``.

    ``other_lift`` is the backoff weight applied to every token that follows a retained context. Tokens listed for that
    context also get their n-gram's ``listed_lift``.

    A token is listed for a context if together they form a frequent n-gram. The remaining probability mass is split
    among all other tokens in proportion to the parent distribution, so a context with no listed tokens equals its
    parent. A context is retained if its count times its Kullback-Leibler divergence from the parent is at least
    ``min_divergence`` per listed token, or if it is a suffix of a longer retained context.
    """
    children_df = None
    for depth, level_df in reversed(list(enumerate(levels, start=1))):
        contexts_df = _context_stats(level_df, smoothing)
        is_retained = F.col("divergence") >= min_divergence * F.col("listed")
        if children_df is not None:
            parents_df = children_df.select(
                F.substring_index("context", " ", -depth).alias("context")
            ).distinct()
            contexts_df = contexts_df.join(
                parents_df.withColumn("is_parent", F.lit(True)), "context", "left"
            )
            is_retained |= F.col("is_parent").isNotNull()
        retained_df = store(
            contexts_df.filter(is_retained).select("context", "seen", "other_lift")
        )
        listed_lift = F.log10(F.col("probability") / F.col("inherited")) - F.col(
            "other_lift"
        )
        yield retained_df.select(
            F.col("context").alias("run"), F.col("seen").alias("count"), "other_lift"
        )
        yield level_df.join(retained_df, "context").select(
            "run", "count", listed_lift.alias("listed_lift")
        )
        children_df = retained_df


def _context_stats(level_df: DataFrame, smoothing: float) -> DataFrame:
    stats_df = level_df.groupBy("context").agg(
        F.max("seen").alias("seen"),
        F.count("*").alias("listed"),
        F.sum("count").alias("count"),
        F.sum("inherited").alias("inherited"),
        F.sum(F.col("count") * F.log(F.col("probability") / F.col("inherited"))).alias(
            "gain"
        ),
    )
    other_count = F.col("seen") - F.col("count")
    # Clamp to epsilon so rounding cannot zero out the mass that a near-deterministic parent leaves for other tokens.
    parent_other_mass = F.greatest(
        1 - F.col("inherited"), F.lit(sys.float_info.epsilon)
    )
    ratio = (
        _smoothed_probability(other_count, parent_other_mass, smoothing)
        / parent_other_mass
    )
    return stats_df.withColumns(
        {
            "divergence": F.col("gain") + other_count * F.log(ratio),
            "other_lift": F.log10(ratio),
        }
    )


def _smoothed_probability(
    count: Column, parent_probability: Column, smoothing: float
) -> Column:
    return (count + smoothing * parent_probability) / (F.col("seen") + smoothing)
