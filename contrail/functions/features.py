"""Feature engineering expressions for observations and segments."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.flight import first_matching_label

# Speed classes and their bin edges in km/h. Each bin excludes its lower edge and includes its upper edge.
SPEED_CLASSES = ("slow", "medium", "fast", "very_fast", "supersonic")
SPEED_CLASS_EDGES = (0, 150, 350, 600, 900, 1_500)


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), treating negative values as 0. Nulls are preserved."""
    return F.log1p(F.when(value < 0, 0.0).otherwise(value))


def gap(first: Column, second: Column) -> Column:
    """Return the absolute difference of two values, treating null as 0."""
    return F.abs(coalesce_zero(first) - coalesce_zero(second))


def known_gap(first: Column, second: Column) -> Column:
    """Return the absolute difference of two values, or 0 if either is null."""
    return coalesce_zero(F.abs(first - second))


def ratio(part: Column, whole: Column) -> Column:
    """Divide ``part`` by ``whole``, returning 0 for null inputs or division by zero."""
    return coalesce_zero(F.try_divide(part, whole))


def speed_class(kmh: Column) -> Column:
    """Bin a speed into its class. Return null for speeds outside all bins, including 0."""
    bins = zip(SPEED_CLASSES, pairwise(SPEED_CLASS_EDGES), strict=True)
    return first_matching_label(
        {name: (kmh > low) & (kmh <= high) for name, (low, high) in bins}
    )


def heading_radians(true_track: Column) -> Column:
    """Convert a heading from degrees to radians, treating null as 0 (north)."""
    return F.radians(coalesce_zero(true_track))


def ground_status(on_ground: Column) -> Column:
    """Map the nullable ``on_ground`` flag to a status label."""
    return first_matching_label(
        {"Ground": on_ground, "Airborne": ~on_ground}, "Unknown"
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range [``low``, ``high``]. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rescale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale from [``low``, ``high``] to [0, 1], clipping out-of-range values. Equal bounds give 0."""
    return F.when(value.isNotNull(), clip(ratio(value - low, high - low), 0.0, 1.0))
