"""Proximity search and clustering of stops using a 3D grid index in earth-centred coordinates.

Coordinates are integer micrometres on the x, y and z axes. Each group of points is summarized by its
bounding box, and pairs of groups whose boxes are too far apart are pruned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from taktline.functions.geo import (
    SPHERE_RADIUS,
    great_circle_metres,
    is_valid_position,
    sphere_coordinates,
)
from taktline.operators import views
from taktline.operators.graph.components import label_components
from taktline.operators.relational import aggregate, distinct, first_per_key, union_all
from taktline.operators.skew import salted_join, lookup_join
from taktline.sources.scratch import keeps_only_result, materialize
from taktline.tables import Tables

AXES = ("x", "y", "z")
MICROMETRES_PER_METRE = 1_000_000
# Search cube width as a multiple of the search radius, so most points probe few cubes besides their own.
SEARCH_CUBE_WIDTH_FACTOR = 4
SPLITS_PER_AXIS = 8


def find_nearby_stops(warehouse: Tables, metres: float = 150) -> DataFrame:
    """Find all pairs of current platforms that belong to different stations and are at most ``metres`` apart.

    Each platform is first joined to the other *stations* within the radius, which avoids a quadratic self-join
    among the platforms of a large station.
    """
    radius = _chord_micrometres(metres) + 10
    width = SEARCH_CUBE_WIDTH_FACTOR * radius
    latest_stops = _with_cartesian_coordinates(
        _get_latest_places(views.scheduled_stops(warehouse))
    )
    stops = materialize(
        latest_stops.selectExpr("id", "station", "latitude", "longitude", *AXES)
    )
    indexed_stops = stops.selectExpr("*", f"{_grid_cube(width)} AS cube")
    stations = aggregate(
        indexed_stops,
        ["cube", "station AS other_station"],
        f"{_bounding_box()} AS other_box",
    )
    probes = _explode_nearby_cubes(
        stops.selectExpr("*", f"{_bounding_box('{}', '{}')} AS box"),
        "box",
        radius,
        width,
    )
    nearby_stations = salted_join(probes, stations, ["cube"], spread_by="id").filter(
        f"station < other_station AND {_box_distance('box', 'other_box')} <= {radius}"
    )
    other_stops = indexed_stops.selectExpr(
        "cube",
        "station AS other_station",
        "id AS other",
        "latitude AS other_lat",
        "longitude AS other_lon",
    )
    distance_expr = great_circle_metres(
        "latitude", "longitude", "other_lat", "other_lon"
    )
    candidates = materialize(
        nearby_stations.select("id", "latitude", "longitude", "cube", "other_station")
    )
    pairs = salted_join(
        candidates, other_stops, ["cube", "other_station"], spread_by="id"
    )
    distances = pairs.selectExpr(
        "least(id, other) AS from_stop",
        "greatest(id, other) AS to_stop",
        f"{distance_expr} AS metres",
    )
    return distances.filter(f"metres <= {metres}")


@keeps_only_result
def cluster_stop_areas(warehouse: Tables, metres: float = 100) -> DataFrame:
    """Cluster the current stop areas by single linkage with a distance threshold of ``metres``.

    Neighbour pairs are never enumerated. A *site* is a grid cube with the threshold as its diagonal, so its areas
    always share a cluster. Two sites are connected as soon as any pair of their areas is within the threshold.
    """
    radius = _chord_micrometres(metres)
    width = max(int(radius / math.sqrt(3)), 1)
    areas = materialize(
        _get_latest_places(views.stop_areas(warehouse)).selectExpr(
            "id", "latitude", "longitude"
        )
    )
    points = _with_cartesian_coordinates(areas).selectExpr(
        "*", f"{_grid_cube(width)} AS cube"
    )
    sites = materialize(_summarize_cells(points, ["cube"]))
    intra_site_edges = lookup_join(points, sites, ["cube"]).selectExpr(
        "id AS a", "first_id AS b"
    )
    edges = union_all(
        [intra_site_edges, *_find_site_edges(points, sites, radius, width)]
    )
    return label_components(areas.selectExpr("id AS node"), edges).toDF(
        "area_id", "cluster_id", "cluster_size"
    )


def _find_site_edges(
    points: DataFrame, sites: DataFrame, radius: int, width: int
) -> list[DataFrame]:
    """Find edges between sites that have at least one pair of points within ``radius``.

    Two cells are connected if their sample points are within the radius, and pruned if their bounding boxes are not.
    The few remaining pairs are subdivided and re-evaluated, down to single points if necessary.
    """
    search_width = SEARCH_CUBE_WIDTH_FACTOR * (radius + width)
    probes = _explode_nearby_cubes(
        _suffix_columns(sites, "a"), "box_a", radius + width, search_width
    )
    targets = _suffix_columns(sites, "b").selectExpr(
        "*", f"{_grid_cube(search_width, 'box_b.low_{}')} AS cube"
    )
    pairs = (
        probes.join(targets, "cube")
        .filter("first_id_a < first_id_b")
        .selectExpr("*", "first_id_a AS a", "first_id_b AS b")
    )

    edges = []
    scale = 1
    while True:
        candidates = materialize(
            pairs.filter(f"{_box_distance('box_a', 'box_b')} <= {radius}").selectExpr(
                "a",
                "b",
                "cube_a AS parent_a",
                "cube_b AS parent_b",
                f"{_box_distance('sample_a', 'sample_b')} <= {radius} AS joined",
            )
        )
        edges.append(distinct(candidates.filter("joined"), "a", "b"))
        unresolved = candidates.join(edges[-1], ["a", "b"], "left_anti").drop("joined")
        if unresolved.isEmpty():
            return edges
        indexed_points = points.selectExpr(
            "id",
            *AXES,
            f"{_grid_cube(width / scale)} AS parent",
            f"{_grid_cube(width / scale / SPLITS_PER_AXIS)} AS cube",
        )
        cells_to_split = distinct(
            unresolved, "explode(array(parent_a, parent_b)) AS parent"
        )
        children = _summarize_cells(
            lookup_join(indexed_points, cells_to_split, ["parent"], "left_semi"),
            ["parent", "cube"],
        )
        pairs = unresolved.join(_suffix_columns(children, "a"), "parent_a").join(
            _suffix_columns(children, "b"), "parent_b"
        )
        scale *= SPLITS_PER_AXIS


def _get_latest_places(places: DataFrame) -> DataFrame:
    return first_per_key(
        places.filter("operator_id IS NOT NULL"), ["operator_id"], "id DESC"
    )


def _with_cartesian_coordinates(places: DataFrame) -> DataFrame:
    coordinate_exprs = (
        f"CAST(rint({MICROMETRES_PER_METRE} * {value}) AS BIGINT) AS {axis}"
        for axis, value in sphere_coordinates("latitude", "longitude").items()
    )
    return places.filter(is_valid_position("latitude", "longitude")).selectExpr(
        "*", *coordinate_exprs
    )


def _chord_micrometres(metres: float) -> int:
    """Convert a great-circle distance in metres to a chord length in micrometres."""
    return round(
        MICROMETRES_PER_METRE
        * 2
        * SPHERE_RADIUS
        * math.sin(min(metres / SPHERE_RADIUS, math.pi) / 2)
    )


def _grid_cube(width: float, coordinate_template: str = "{}") -> str:
    """Build the SQL expression for a point's grid cube. ``coordinate_template`` has a placeholder for the axis."""
    index_exprs = (
        f"floor({coordinate_template.format(axis)} / {float(width)!r}D) AS {axis}"
        for axis in AXES
    )
    return f"struct({', '.join(index_exprs)})"


def _bounding_box(low: str = "min({})", high: str = "max({})") -> str:
    """Build a bounding box expression from corner templates with an axis placeholder. Defaults to a group's extent."""
    corners = (
        f"{low.format(axis)} AS low_{axis}, {high.format(axis)} AS high_{axis}"
        for axis in AXES
    )
    return f"struct({', '.join(corners)})"


def _box_distance(left: str, right: str) -> str:
    """Build the SQL expression for the minimum distance between two bounding boxes."""
    axis_gaps = (
        f"greatest({left}.low_{axis} - {right}.high_{axis}, {right}.low_{axis} - {left}.high_{axis}, 0)"
        for axis in AXES
    )
    return "sqrt(" + " + ".join(f"pow({gap}, 2)" for gap in axis_gaps) + ")"


def _summarize_cells(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each cell's lowest id, that point as a ``sample``, and the bounding ``box`` of all its points."""
    return aggregate(
        points,
        keys,
        "min(id) AS first_id",
        f"{_bounding_box('min_by({}, id)', 'min_by({}, id)')} AS sample",
        f"{_bounding_box()} AS box",
    )


def _suffix_columns(cells: DataFrame, suffix: str) -> DataFrame:
    return cells.toDF(*(f"{column}_{suffix}" for column in cells.columns))


def _explode_nearby_cubes(
    df: DataFrame, box: str, radius: int, width: int
) -> DataFrame:
    """Explode each row into one row per ``cube`` within ``radius`` of its bounding box on every axis."""
    for axis in AXES:
        index_range = f"floor(({box}.low_{axis} - {radius}) / {width}), floor(({box}.high_{axis} + {radius}) / {width})"
        df = df.selectExpr("*", f"explode(sequence({index_range})) AS cube_{axis}")
    return df.selectExpr(
        "*", f"struct({', '.join(f'cube_{axis} AS {axis}' for axis in AXES)}) AS cube"
    )
