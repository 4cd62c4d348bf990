"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, pi, radians, sin, sqrt

from offerlake.functions.text import as_column

EARTH_RADIUS_KM = 6371.0


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(number) < float("inf")


def is_valid_coordinate(latitude: Column | str, longitude: Column | str) -> Column:
    """Return true if latitude is in [-90, 90] and longitude is in [-180, 180] degrees."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def haversine_km(
    latitude_a: Column | str,
    longitude_a: Column | str,
    latitude_b: Column | str,
    longitude_b: Column | str,
) -> Column:
    """Return the great-circle distance in km between points in degrees. Propagates null and NaN."""
    degrees = [
        as_column(angle) for angle in (latitude_a, longitude_a, latitude_b, longitude_b)
    ]
    phi_a, lambda_a, phi_b, lambda_b = (radians(angle) for angle in degrees)
    lat_term = F.pow(sin((phi_b - phi_a) / 2), 2)
    lon_term = cos(phi_a) * cos(phi_b) * F.pow(sin((lambda_b - lambda_a) / 2), 2)
    # Floating-point error can push the sum just outside 0..1. `least` would turn null and NaN into
    # 1, so the upper bound is itself null or NaN whenever an input is.
    upper_bound = sum(degrees[1:], degrees[0]) * 0 + 1
    return asin(sqrt(least(F.abs(lat_term + lon_term), upper_bound))) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert a point to x, y, z on the unit sphere, avoiding pole and antimeridian edge cases."""
    phi = radians(latitude)
    lam = radians(longitude)
    return [cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)]


def chord_length(distance_km: Column | str) -> Column:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    half_angle = as_column(distance_km) / (2 * EARTH_RADIUS_KM)
    return sin(least(half_angle, pi() / 2)) * 2
