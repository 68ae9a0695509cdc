"""Aggregations for histograms, pie charts, density plots and box plots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.features import ground_status
from contrail.operators.filters import drop_incomplete_rows
from contrail.operators.quantiles import QUARTILES, compute_column_stats

# An aircraft counts as flying above this speed in km/h and this altitude in metres.
FLYING_KMH = 50
FLYING_ALTITUDE = 100

# Upper bound of the speed axis, in km/h.
MAX_SPEED_KMH = 1_200

# Box plot outlier fences are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def segment_speed_histogram(segments: DataFrame, width: int = 50) -> DataFrame:
    """Count moving segments per mean speed bucket, labelled by lower bound. Empty buckets are omitted."""
    speed = F.col("avg_velocity_kmh")
    buckets = segments.filter(speed > 0).groupBy(
        _bin_lower_bound(speed, width).alias("velocity_bucket")
    )
    return buckets.agg(F.count("*").alias("segments"))


def observed_speed_histogram(
    observations: DataFrame, width: int = 30, top_kmh: int = MAX_SPEED_KMH
) -> DataFrame:
    """Count observations per speed bin from 0 to ``top_kmh`` (exclusive). Empty bins are omitted."""
    speed = F.col("velocity_kmh")
    bins = observations.filter((speed >= 0) & (speed < top_kmh)).groupBy(
        _bin_lower_bound(speed, width).cast("int").alias("bin_start")
    )
    return bins.agg(F.count("*").alias("observations"))


def heading_histogram(observations: DataFrame, width: int = 10) -> DataFrame:
    """Count observations per compass sector, including empty ones. A heading of 360 falls in the last sector."""
    track = F.col("true_track")
    sector_starts = range(0, 360, width)
    sector = F.least(_bin_lower_bound(track, width), F.lit(sector_starts[-1])).cast(
        "int"
    )
    binned = observations.filter(track.between(0, 360)).select(
        sector.alias("sector_start"), F.lit(1).alias("weight")
    )
    all_sectors = observations.sparkSession.range(0, 360, width, 1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    return (
        binned.union(all_sectors)
        .groupBy("sector_start")
        .agg(F.sum("weight").alias("observations"))
    )


def band_shares(rows: DataFrame, count_name: str) -> DataFrame:
    """Count rows per altitude band as ``count_name``, and add each band's percentage of the total."""
    counts = (
        drop_incomplete_rows(rows, ["altitude_level"])
        .groupBy("altitude_level")
        .agg(F.count("*").alias(count_name))
    )
    return counts.withColumn(
        "share_pct",
        100 * F.col(count_name) / F.sum(count_name).over(Window.partitionBy()),
    )


def filter_cruising_segments(segments: DataFrame) -> DataFrame:
    """Return the segments above the in-flight speed and altitude thresholds."""
    return segments.filter(
        (F.col("avg_velocity_kmh") > FLYING_KMH)
        & (F.col("avg_altitude") > FLYING_ALTITUDE)
    )


def speed_altitude_density(segments: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a 2D histogram of cruising segments, with equal-width bins over their speed and altitude ranges."""
    points = (
        filter_cruising_segments(segments)
        .select("avg_velocity_kmh", "avg_altitude")
        .toDF("speed", "altitude")
    )
    bin_indices, lower_bounds = [], []
    for axis, count, min_value, max_value in compute_column_stats(
        points, points.columns
    ):
        start, value_range = (min_value, max_value - min_value) if count else (0.0, 0.0)
        bin_index = (
            F.floor(bins * (F.col(axis) - start) / value_range)
            if value_range
            else F.lit(0)
        )
        bin_indices.append(
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias(f"{axis}_bin")
        )
        lower_bounds.append(
            (start + F.col(f"{axis}_bin") * value_range / bins).alias(f"{axis}_from")
        )
    cell_counts = points.groupBy(bin_indices).agg(F.count("*").alias("segments"))
    return cell_counts.select("speed_bin", "altitude_bin", *lower_bounds, "segments")


def status_speed_box(
    observations: DataFrame, top_kmh: int = MAX_SPEED_KMH
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per ground status, for speeds from 0 to ``top_kmh``.

    Enriched speeds have two decimals, so one scan reduces any number of rows to at most ``100 * top_kmh + 1`` counts
    for each of the three statuses. All statistics are derived from this frequency table.
    """
    speed = F.col("velocity_kmh")
    status = ground_status(F.col("on_ground")).alias("status")
    counts = (
        observations.filter(speed.between(0, top_kmh)).groupBy(status, speed).count()
    )
    quartiles = F.percentile(speed, list(QUARTILES.values()), F.col("count")).over(
        Window.partitionBy("status")
    )
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = speed.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        counts.withColumn("quartiles", quartiles)
        .withColumns(
            {name: F.col("quartiles")[index] for index, name in enumerate(QUARTILES)}
        )
        .groupBy("status")
        .agg(
            F.sum("count").alias("observations"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, speed)).alias("whisker_low"),
            F.max(F.when(is_inlier, speed)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def _bin_lower_bound(value: Column, width: int) -> Column:
    return F.try_multiply(F.floor(value / width), F.lit(width))
