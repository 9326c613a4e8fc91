"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians(lon2 - lon1) / 2) ** 2
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    haversine = lat_term + cos_lat_product * lon_term
    # Floating-point error can push the value for antipodes just above 1.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
