"""Geodesic distance on the WGS-84 ellipsoid, as a column expression.

Uses the formulas from Vincenty (1975), "Direct and inverse solutions of geodesics on the
ellipsoid". Fixed-point iteration finds the longitude difference on an auxiliary sphere. It
diverges for near-antipodal points, so those solve the same equation by bisection.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid parameters.
_EQUATOR_RADIUS = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_POLAR_RADIUS = _EQUATOR_RADIUS * (1 - _FLATTENING)

# The reports round this conversion factor to whole metres.
METRES_PER_MILE = 1609

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-14
_NEAR_ANTIPODAL_ANGLE = math.radians(170)
# Perturbation in radians (6 mm) that resolves the ambiguous azimuth at exactly opposite latitudes.
_EPSILON = 1e-9


def geodesic_metres(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return metres between two points given in degrees; null for null or invalid coordinates."""
    valid = (
        (F.abs(lon1) <= 180)
        & (F.abs(lat1) <= 90)
        & (F.abs(lon2) <= 180)
        & (F.abs(lat2) <= 90)
    )
    lon_diff_degrees = F.abs(lon2 - lon1)
    lon_diff = F.radians(F.least(lon_diff_degrees, 360 - lon_diff_degrees))
    reduced_lat1, reduced_lat2 = (
        F.atan((1 - _FLATTENING) * F.tan(F.radians(lat))) for lat in (lat1, lat2)
    )
    is_degenerate = (lon_diff > _NEAR_ANTIPODAL_ANGLE) & (
        F.abs(reduced_lat1 + reduced_lat2) < _EPSILON
    )
    reduced_lat2 = F.when(is_degenerate, _EPSILON - reduced_lat1).otherwise(
        reduced_lat2
    )
    ends = F.struct(
        lon_diff.alias("gap"),
        F.sin(reduced_lat1).alias("sin1"),
        F.cos(reduced_lat1).alias("cos1"),
        F.sin(reduced_lat2).alias("sin2"),
        F.cos(reduced_lat2).alias("cos2"),
    )
    return F.when(valid, _let(ends, _solve_distance))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _solve_distance(ends: Column) -> Column:
    """Solve for the longitude difference on the auxiliary sphere and return the geodesic length."""
    lon_diff = ends["gap"]
    initial_state = _search(
        lon_diff,
        lon_diff,
        F.least(lon_diff + _FLATTENING * math.pi, F.lit(math.pi)),
        F.lit(False),
    )

    def update_state(state: Column, _: Column) -> Column:
        implied_lon = lon_diff + _let(
            _great_circle_arc(ends, state["guess"]), _longitude_correction
        )
        next_state = _let(
            implied_lon,
            lambda lon: _refine_longitude(state, lon, lon_diff > _NEAR_ANTIPODAL_ANGLE),
        )
        return F.when(state["done"], state).otherwise(next_state)

    def compute_distance(state: Column) -> Column:
        return _let(_great_circle_arc(ends, state["guess"]), _arc_metres)

    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_ITERATIONS),
        initial_state,
        update_state,
        compute_distance,
    )


def _search(guess: Column, low: Column, high: Column, done: Column) -> Column:
    return F.struct(
        guess.alias("guess"), low.alias("low"), high.alias("high"), done.alias("done")
    )


def _refine_longitude(
    state: Column, implied_lon: Column, use_bisection: Column
) -> Column:
    """Return the next solver state, given the longitude implied by the current guess."""
    guess = state["guess"]
    low = F.when(implied_lon > guess, guess).otherwise(state["low"])
    high = F.when(implied_lon > guess, state["high"]).otherwise(guess)
    converged = F.abs(implied_lon - guess) < _TOLERANCE
    next_guess = (
        F.when(~use_bisection, implied_lon)
        .when(converged, guess)
        .otherwise((low + high) / 2)
    )
    return _search(next_guess, low, high, converged)


def _great_circle_arc(ends: Column, longitude: Column) -> Column:
    """Compute the great-circle arc's central angle, equatorial azimuth and midpoint terms."""
    sin1, cos1, sin2, cos2 = (ends[name] for name in ("sin1", "cos1", "sin2", "cos2"))
    eastward = cos2 * F.sin(longitude)
    northward = cos1 * sin2 - sin1 * cos2 * F.cos(longitude)
    sin_angle = F.hypot(eastward, northward)
    base_arc = F.struct(
        sin_angle.alias("sin"),
        (sin1 * sin2 + cos1 * cos2 * F.cos(longitude)).alias("cos"),
        F.coalesce(F.try_divide(cos1 * eastward, sin_angle), F.lit(0.0)).alias(
            "sin_azimuth"
        ),
    )

    def add_derived_fields(arc: Column) -> Column:
        cos_sq_azimuth = 1 - arc["sin_azimuth"] * arc["sin_azimuth"]
        midpoint = arc["cos"] - F.try_divide(2 * sin1 * sin2, cos_sq_azimuth)
        return (
            arc.withField("angle", F.atan2(arc["sin"], arc["cos"]))
            .withField("cos_sq_azimuth", cos_sq_azimuth)
            .withField("midpoint", F.coalesce(midpoint, F.lit(0.0)))
        )

    return _let(base_arc, add_derived_fields)


def _longitude_correction(arc: Column) -> Column:
    """Return the arc's longitude span on the auxiliary sphere minus its span on the ellipsoid."""
    cos_sq = arc["cos_sq_azimuth"]
    midpoint = arc["midpoint"]
    c = _FLATTENING / 16 * cos_sq * (4 + _FLATTENING * (4 - 3 * cos_sq))
    periodic_term = (
        c * arc["sin"] * (midpoint + c * arc["cos"] * (2 * midpoint * midpoint - 1))
    )
    return (1 - c) * _FLATTENING * arc["sin_azimuth"] * (arc["angle"] + periodic_term)


def _arc_metres(arc: Column) -> Column:
    """Convert an arc on the auxiliary sphere to its length in metres on the ellipsoid."""
    sin, midpoint = arc["sin"], arc["midpoint"]
    midpoint_sq = midpoint * midpoint
    u_sq = arc["cos_sq_azimuth"] * ((_EQUATOR_RADIUS / _POLAR_RADIUS) ** 2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    second_order = arc["cos"] * (2 * midpoint_sq - 1)
    third_order = b / 6 * midpoint * (4 * sin * sin - 3) * (4 * midpoint_sq - 3)
    delta_sigma = b * sin * (midpoint + b / 4 * (second_order - third_order))
    return _POLAR_RADIUS * a * (arc["angle"] - delta_sigma)
