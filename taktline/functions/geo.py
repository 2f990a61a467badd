"""Distances on the WGS84 ellipsoid and on a sphere.

Positions are first converted to earth-centred (ECEF) coordinates, which avoids special cases at the
poles and the antimeridian.
"""

EQUATOR_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATOR_RADIUS * (1 - FLATTENING)
SPHERE_RADIUS = 6371000.0

# Up to this chord length, the closed-form approximation is within 0.1 mm of the geodesic distance.
SHORT_CHORD_METRES = 150000
# Enough bisection steps on the azimuth to reach full precision, even along the equator.
BISECTION_ITERATIONS = 100

_A = f"{EQUATOR_RADIUS!r}D"
_B = f"{POLAR_RADIUS!r}D"
_F = f"{FLATTENING!r}D"
_AXIS_RATIO_SQUARED = f"{(EQUATOR_RADIUS / POLAR_RADIUS) ** 2!r}D"


def is_valid_position(latitude: str, longitude: str) -> str:
    """Check whether both coordinates are non-null and in range."""
    return f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180"


def sphere_coordinates(latitude: str, longitude: str) -> dict[str, str]:
    """Convert a position in degrees to earth-centred x, y and z on the sphere, in metres."""
    parallel_radius = f"{SPHERE_RADIUS}D * cos(radians({latitude}))"
    return {
        "x": f"{parallel_radius} * cos(radians({longitude}))",
        "y": f"{parallel_radius} * sin(radians({longitude}))",
        "z": f"{SPHERE_RADIUS}D * sin(radians({latitude}))",
    }


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance between two positions given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"2 * {SPHERE_RADIUS}D * asin(sqrt(least({haversine}, 1D)))"


def ellipsoid_point(latitude: str, longitude: str) -> str:
    """Convert a position in degrees to a struct of earth-centred x, y and z on the ellipsoid, in metres."""
    phi = f"radians({latitude})"
    lam = f"radians({longitude})"
    normal_radius = (
        f"{_A} / sqrt(pow(cos({phi}), 2) + pow(sin({phi}), 2) / {_AXIS_RATIO_SQUARED})"
    )
    return (
        f"named_struct('x', {normal_radius} * cos({phi}) * cos({lam}), 'y', {normal_radius} * cos({phi}) * sin({lam}),"
        f" 'z', {normal_radius} * sin({phi}) / {_AXIS_RATIO_SQUARED})"
    )


def geodesic_metres(p: str, q: str) -> str:
    """Compute the geodesic distance between two ``ellipsoid_point`` columns, or null if either is null."""
    chord = (
        f"sqrt(pow({p}.x - {q}.x, 2) + pow({p}.y - {q}.y, 2) + pow({p}.z - {q}.z, 2))"
    )
    return (
        f"CASE WHEN {chord} = 0 THEN 0D WHEN {chord} < {SHORT_CHORD_METRES} THEN {_short_arc_metres(p, q, chord)}"
        f" WHEN {chord} IS NOT NULL THEN {_long_arc_metres(p, q)} END"
    )


def _short_arc_metres(p: str, q: str, chord: str) -> str:
    """Approximate the arc length from the chord and the ellipsoid's curvature along it at its midpoint."""
    scaled_chord_sq = f"pow({p}.x - {q}.x, 2) + pow({p}.y - {q}.y, 2) + {_AXIS_RATIO_SQUARED} * pow({p}.z - {q}.z, 2)"
    gradient = f"sqrt(pow({p}.x + {q}.x, 2) + pow({p}.y + {q}.y, 2) + pow({_AXIS_RATIO_SQUARED} * ({p}.z + {q}.z), 2))"
    half_angle = f"atan(({scaled_chord_sq}) / {chord} / {gradient})"
    return f"{chord} * {half_angle} / sin({half_angle})"


def _long_arc_metres(p: str, q: str) -> str:
    """Compute the arc length with Vincenty's (1975) series, finding the initial azimuth by bisection.

    With the point farther from the equator reflected into the southern hemisphere, the longitude difference
    increases monotonically with the azimuth (Karney 2013). Bisection therefore converges even for antipodal
    points, where the classic iteration fails. ``tilt`` is the azimuth measured from due east.
    """
    endpoint_terms = {
        "sin_from": f"greatest(greatest(abs({p}.z), abs({q}.z)) / {_B}, 1E-12)",
        "cos_from": f"least(hypot({p}.x, {p}.y), hypot({q}.x, {q}.y)) / {_A}",
        "sin_to": f"-sign({p}.z * {q}.z) * least(abs({p}.z), abs({q}.z)) / {_B}",
        "wanted": f"atan2(abs({p}.x * {q}.y - {p}.y * {q}.x), {p}.x * {q}.x + {p}.y * {q}.y)",
    }
    longitude_delta = _let(
        {"c": f"{_F} / 16 * slant * (4 + {_F} * (4 - 3 * slant))"},
        "atan2(clairaut * sin_to, north_to) + atan2(clairaut * sin_from, north_from)"
        f" - (1 - c) * {_F} * clairaut * (arc + c * sin(arc) * (mid + c * cos(arc) * (2 * mid * mid - 1)))",
    )
    u = f"(slant * ({_AXIS_RATIO_SQUARED} - 1))"
    arc_length = _let(
        {
            "scale": f"1 + {u} / 16384 * (4096 + {u} * (-768 + {u} * (320 - 175 * {u})))",
            "k": f"{u} / 1024 * (256 + {u} * (-128 + {u} * (74 - 47 * {u})))",
        },
        f"{_B} * scale * (arc - k * sin(arc) * (mid + k / 4 * (cos(arc) * (2 * mid * mid - 1)"
        " - k / 6 * mid * (4 * pow(sin(arc), 2) - 3) * (4 * mid * mid - 3))))",
    )
    next_tilt = f"tilt + if({_bind_geodesic_terms(longitude_delta)} < wanted, 1, -1) * pi() / pow(2, halving + 1)"
    return _let(
        endpoint_terms,
        f"aggregate(sequence(1, {BISECTION_ITERATIONS}), 0D, (tilt, halving) -> {next_tilt}, tilt -> {_bind_geodesic_terms(arc_length)})",
    )


def _bind_geodesic_terms(body: str) -> str:
    """Bind the auxiliary-sphere terms in ``body`` for the geodesic with initial azimuth ``tilt``."""
    start = "atan2(sin_from, north_from)"
    end = "atan2(sin_to, north_to)"
    heading_terms = {
        "clairaut": "cos(tilt) * cos_from",
        "north_from": "-sin(tilt) * cos_from",
        "north_to": "sqrt(pow(sin(tilt) * cos_from, 2) + (sin_from - sin_to) * (sin_from + sin_to))",
    }
    arc_terms = {
        "arc": f"{end} + {start}",
        "mid": f"cos({end} - {start})",
        "slant": "1 - clairaut * clairaut",
    }
    return _let(heading_terms, _let(arc_terms, body))


def _let(bindings: dict[str, str], body: str) -> str:
    """Wrap ``body`` in let bindings so that each bound expression is evaluated once."""
    for name, expr in bindings.items():
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
