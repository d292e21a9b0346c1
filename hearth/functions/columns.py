"""Scalar expressions of the housing domain.

All are plain Spark expressions, so they stay inside whole-stage code
generation. Divisions never raise: a zero or null divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid coordinate ranges of the country covered by the data, bounds included.
LATITUDE_RANGE = (42.0, 83.0)
LONGITUDE_RANGE = (-141.0, -53.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def outside(c: Column | str, bounds: tuple[float, float]) -> Column:
    """True when a non-null value lies strictly outside [lo, hi]; never null."""
    c = _col(c)
    lo, hi = bounds
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))


def coordinates_invalid(
    latitude: Column | str = "latitude",
    longitude: Column | str = "longitude",
    lat_range: tuple[float, float] = LATITUDE_RANGE,
    lon_range: tuple[float, float] = LONGITUDE_RANGE,
) -> Column:
    """True if either non-null coordinate is outside its range; a null alone is not flagged."""
    return outside(latitude, lat_range) | outside(longitude, lon_range)


def price_per_m2(price: Column | str = "average_price", area: Column | str = "area_size_m2") -> Column:
    return safe_divide(price, area)


def population_density(population: Column | str = "population", km2: Column | str = "area_size_km2") -> Column:
    return safe_divide(population, km2)


def total_tax_rate(gst: Column | str = "GST", hst: Column | str = "HST", pst: Column | str = "PST") -> Column:
    """Sum of the three rates in percent; null when any of them is null."""
    return _col(gst) + _col(hst) + _col(pst)


def facility_count(facilities: Column | str = "facilities") -> Column:
    """Number of facilities, as an int; null for a null array."""
    c = _col(facilities)
    return F.when(c.isNotNull(), F.size(c)).cast("int")
