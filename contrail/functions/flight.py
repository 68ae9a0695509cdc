"""Derived columns for every observation: speed in km/h, altitude band and world region."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

KMH_PER_METRE_PER_SECOND = 3.6

# Exclusive upper bound, in metres, of each altitude band between "ground" and "very_high".
BAND_CEILINGS = {"low": 1_000, "medium": 6_000, "high": 12_000}

# Absolute latitude, in degrees, above which a position is polar.
POLAR_LATITUDE = 60

# Bounding box per region, as (west, east) longitudes and (south, north) latitudes. The first match is used.
REGION_BOXES = {
    "europe_africa": ((-30, 60), (0, 60)),
    "asia_pacific": ((60, 150), (0, 60)),
    "north_america": ((-180, -30), (0, 60)),
    "south_america": ((-90, -30), (-60, 0)),
}


def first_matching_label(
    conditions: dict[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def mps_to_kmh(velocity: Column) -> Column:
    """Convert metres per second to km/h without rounding."""
    return velocity * KMH_PER_METRE_PER_SECOND


def velocity_kmh(velocity: Column) -> Column:
    """Convert metres per second to km/h, rounded half up to two decimal places."""
    kmh = mps_to_kmh(velocity)
    hundredths = F.rint(kmh * 100)
    # Spark's ``round`` allocates a decimal per row. Except near a rounding tie, plain arithmetic gives the same double.
    use_fast_path = (F.abs(kmh * 100 - hundredths) < 0.49) & (F.abs(kmh) < 1e9)
    return F.when(use_fast_path, hundredths.cast("long") / 100).otherwise(
        F.round(kmh, 2)
    )


def altitude_level(altitude: Column) -> Column:
    """Return the band for a barometric altitude, regardless of the aircraft's ground flag."""
    airborne = {band: altitude < ceiling for band, ceiling in BAND_CEILINGS.items()}
    return first_matching_label(
        {UNKNOWN: altitude.isNull(), "ground": altitude <= 0, **airborne}, "very_high"
    )


def flight_region(
    longitude: Column, latitude: Column, include_edges: bool = True
) -> Column:
    """Return a position's world region. The warehouse uses inclusive bounds; the publisher uses exclusive bounds."""

    def in_range(value: Column, low: int, high: int) -> Column:
        return (
            value.between(low, high)
            if include_edges
            else (value > low) & (value < high)
        )

    conditions = {
        UNKNOWN: longitude.isNull() | latitude.isNull(),
        "arctic": latitude > POLAR_LATITUDE,
        "antarctic": latitude < -POLAR_LATITUDE,
    }
    for region, (lon_bounds, lat_bounds) in REGION_BOXES.items():
        conditions[region] = in_range(longitude, *lon_bounds) & in_range(
            latitude, *lat_bounds
        )
    return first_matching_label(conditions, "other")
