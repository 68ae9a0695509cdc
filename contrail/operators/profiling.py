"""Column profiling statistics. Each result has a small, fixed number of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.features import clip
from contrail.functions.times import DAY, window_start
from contrail.operators.layers import with_event_hour
from contrail.operators.quantiles import (
    QUARTILES,
    ColumnStats,
    exact_quantiles,
    to_double_or_null,
)
from contrail.schemas import DOUBLE, struct
from contrail.session import coalesce_splits, create_literal_df

# Number of partitions whose sketches are merged together before the final per-period merge.
SKETCHES_PER_MERGE = 1_000


def summarize(
    rows: DataFrame, columns: Sequence[str], label_name: str = "column_name"
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min and max in one scan, ignoring nulls."""

    def build_aggs(value: Column) -> dict[str, Column]:
        return {
            "value_count": F.count(value),
            "mean": F.avg(value),
            "std_dev": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return aggregate_per_label(
        rows,
        label_name,
        {name: build_aggs(to_double_or_null(name)) for name in columns},
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``summarize`` statistics plus exact quartiles. Runs eagerly and takes two to four scans."""
    summary_df = summarize(rows, columns)
    profiles = summary_df.collect()
    column_stats = [
        ColumnStats(p.column_name, p.value_count, p.min_value, p.max_value)
        for p in profiles
    ]
    quartiles = exact_quantiles(rows, column_stats, list(QUARTILES.values()))
    profile_df = create_literal_df(
        rows.sparkSession,
        [
            (*p, *quartiles.get(p.column_name, [None] * len(QUARTILES)))
            for p in profiles
        ],
        struct(summary_df.schema, **dict.fromkeys(QUARTILES, DOUBLE)),
    )
    return profile_df.select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_quartiles(
    rows: DataFrame, columns: Sequence[str], relative_error: float = 0.0005
) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate quartiles, in one scan.

    A quartile's rank is off by at most ``relative_error`` times the count.
    """

    def build_aggs(value: Column) -> dict[str, Column]:
        percentiles = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / relative_error)
        )
        quartiles = {name: percentiles[index] for index, name in enumerate(QUARTILES)}
        return {
            "value_count": F.count(value),
            "min_value": F.min(value),
            **quartiles,
            "max_value": F.max(value),
        }

    return aggregate_per_label(
        coalesce_splits(rows),
        "column_name",
        {name: build_aggs(to_double_or_null(name)) for name in columns},
    )


def missing_values(rows: DataFrame) -> DataFrame:
    """Return the null count and null percentage of each column."""

    def build_aggs(name: str) -> dict[str, Column]:
        null_count = F.count("*") - F.count(name)
        return {
            "missing": null_count,
            "pct_missing": F.round(F.try_divide(100 * null_count, F.count("*")), 1),
        }

    return aggregate_per_label(
        rows, "column_name", {name: build_aggs(name) for name in rows.columns}
    )


def correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered feature pair, using rows where both are non-null.

    Rows are pre-aggregated once by null pattern, then each pair combines the groups where both features are present.
    This needs a sixth of the aggregation state of a separate ``corr`` per pair.
    """
    a = F.col("a")
    b = F.col("b")
    count = F.col("rows")
    sums, products, min_values, max_values = map(
        F.col, ("sums", "products", "lows", "highs")
    )

    def if_complete(value: Column) -> Column:
        return F.when(sums[a].isNotNull() & sums[b].isNotNull(), value)

    def comoment(i: Column, j: Column) -> Column:
        correction = F.try_divide(
            F.sum(if_complete(sums[i])) * F.sum(if_complete(sums[j])),
            F.sum(if_complete(count)),
        )
        return F.sum(if_complete(products[i][j])) - correction

    def has_variance(i: Column) -> Column:
        return (
            F.min(if_complete(min_values[i])) < F.max(if_complete(max_values[i]))
        ) & (comoment(i, i) > 0)

    correlation = F.try_divide(comoment(a, b), F.sqrt(comoment(a, a) * comoment(b, b)))
    return (
        _sum_by_null_pattern(rows, features)
        .select("*", F.posexplode(F.lit(list(features))).alias("a", "feature_a"))
        .select("*", F.posexplode(F.lit(list(features))).alias("b", "feature_b"))
        .groupBy("feature_a", "feature_b")
        .agg(
            F.coalesce(F.sum(if_complete(count)), F.lit(0)).alias("pair_count"),
            F.when(
                has_variance(a) & has_variance(b), clip(correlation, -1.0, 1.0)
            ).alias("correlation"),
        )
    )


def approximate_distinct_aircraft(
    observations: DataFrame, hll_precision: int = 14
) -> DataFrame:
    """Return exact observation counts and approximate distinct aircraft counts per event hour, per day and overall.

    One scan builds HyperLogLog sketches, which are merged in two stages: by hour and partition group, then by
    period. An ``hll_precision`` of 14 gives a standard error of 0.8%.
    """
    hourly_df = (
        with_event_hour(observations)
        .withColumn("part", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("bucket", "part")
        # Hash the ICAO address because HLL sketches ignore empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("icao24"), hll_precision).alias("sketch"),
        )
    )
    starts = {
        "hour": F.col("bucket"),
        "day": window_start(F.col("bucket"), DAY),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    # Ensure the overall row is returned even for empty input.
    placeholder_df = observations.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("grain"), F.lit(0).alias("rows")
    )
    return (
        hourly_df.select(F.inline(F.array(periods)), "rows", "sketch")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
        )
    )


def aggregate_per_label(
    rows: DataFrame, label_name: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in ``aggs_by_label`` in one scan and return one row per label."""
    records = [
        F.struct(
            F.lit(label).alias(label_name),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        for label, aggs in aggs_by_label.items()
    ]
    return rows.agg(F.array(records).alias("records")).select(F.inline("records"))


def _sum_by_null_pattern(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Group by null pattern and compute the row count and each feature's sum, min, max and cross-product sums.

    Values are mean-centred first for numerical stability. An all-null row is always added so that every feature
    pair appears in the correlation output, even for empty input.
    """
    means = rows.agg(
        *[F.avg(to_double_or_null(name)).alias(name) for name in features]
    ).first()
    centred_df = rows.select(
        [
            (to_double_or_null(name) - (means[name] or 0.0)).alias(name)
            for name in features
        ]
    )
    null_row_df = create_literal_df(
        rows.sparkSession,
        [[None] * len(features)],
        struct(**dict.fromkeys(features, DOUBLE)),
    )
    non_null_mask = sum(
        F.col(name).isNotNull().cast("long") * 2**bit
        for bit, name in enumerate(features)
    )
    products = [
        F.array([F.sum(F.col(min(a, b)) * F.col(max(a, b))) for b in features])
        for a in features
    ]
    return (
        centred_df.union(null_row_df)
        .groupBy(non_null_mask.alias("presence"))
        .agg(
            F.count("*").alias("rows"),
            F.array([F.sum(name) for name in features]).alias("sums"),
            F.array([F.min(name) for name in features]).alias("lows"),
            F.array([F.max(name) for name in features]).alias("highs"),
            F.array(products).alias("products"),
        )
    )
