"""Geographic column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees.

    ``a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)`` with the
    differences taken in degrees and then converted, and
    ``d = 2 R atan2(sqrt(a), sqrt(1 - a))``. Rounding can push ``a`` a hair
    above 1 for antipodal points; it is clamped so ``sqrt(1 - a)`` stays
    defined (``NaN > 1`` is true in Spark, hence the explicit NaN test).
    A null coordinate gives null. Pure JVM expression, no UDF.
    """
    la1, lo1, la2, lo2 = map(_col, (lat1, lon1, lat2, lon2))
    s_phi = F.sin(F.radians(la1 - la2) / 2)
    s_lam = F.sin(F.radians(lo1 - lo2) / 2)
    a = s_phi * s_phi + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * (s_lam * s_lam)
    a = F.when(~F.isnan(a) & (a > 1), F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def trip_distance_km() -> Column:
    """Pickup-to-dropoff distance of a trip record (latitude first, as the formula takes it)."""
    return haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def grid_cell(coord: str | Column, cells_per_degree: int = 100) -> Column:
    """Index of the grid cell holding a coordinate: ``floor(coord * cells_per_degree)``."""
    return F.floor(_col(coord) * F.lit(float(cells_per_degree))).cast("bigint")
