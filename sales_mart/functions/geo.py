"""Coordinates: the country's bounding box and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box of plausible points (degrees, inclusive).
LAT_MIN, LAT_MAX = -34.0, 5.5
LNG_MIN, LNG_MAX = -74.0, -34.0
EARTH_RADIUS_KM = 6371.0


def lat_ok(lat: Column) -> Column:
    return lat.between(LAT_MIN, LAT_MAX)


def lng_ok(lng: Column) -> Column:
    return lng.between(LNG_MIN, LNG_MAX)


def usable_point(lat: Column, lng: Column) -> Column:
    return lat_ok(lat) & lng_ok(lng)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
