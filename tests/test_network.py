"""Compare graph searches and spatial joins with brute-force results on random networks containing edge cases."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from taktline.operators.analysis import proximity, similarity
from taktline.operators.graph import components, reach
from taktline.operators.skew import HOT_KEY_THRESHOLD_CONF
from tests.builders import (
    make_calendar,
    make_dataframe,
    march_date,
    pattern,
    collect_sorted,
    make_timetable,
)

NUM_PATTERNS = 70
START, CHANGE = 1000, 120


class RandomNetwork:
    """Test network with parentless stops, missing or decreasing timings, boarding/alighting restrictions and virtual journeys."""

    def __init__(self, seed: int) -> None:
        rng = random.Random(seed)
        stops = [
            {
                "id": stop_id,
                "stoparearef": 1000 + stop_id // 2 if rng.random() < 0.9 else None,
                "isscheduled": rng.random() < 0.95,
            }
            for stop_id in range(160)
        ]
        self.origins = [1003, 1040, 1999]
        self.station = {
            stop["id"]: stop["stoparearef"] or stop["id"]
            for stop in stops
            if stop["isscheduled"]
        }
        self.points = []
        self.timings = {}
        self.journeys = []
        for pattern_id in range(NUM_PATTERNS):
            base_stop_id = rng.randrange(160)
            for order in range(0, 2 * rng.randint(1, 8), 2):
                access_flags = {
                    "forboarding": rng.random() < 0.9,
                    "foralighting": rng.random() < 0.9,
                }
                self.points.append(
                    {
                        "journeypatternref": pattern_id,
                        "pointorder": order,
                        "pointref": base_stop_id + rng.randint(-15, 15),
                        **access_flags,
                    }
                )
                for profile_id in (2 * pattern_id, 2 * pattern_id + 1):
                    if rng.random() < 0.95:
                        self.timings[profile_id, order] = (
                            60 * order + rng.choice([0, 0, 60, 300]),
                            rng.choice([0, 60]),
                        )
            for _ in range(rng.choice([0, 3, 20, 40, 40])):
                self.journeys.append(
                    {
                        "id": len(self.journeys),
                        "journeypatternref": pattern_id,
                        "timedemandgroupref": 2 * pattern_id + rng.randrange(2),
                        "availabilityconditionref": rng.choice([1, 1, 1, 2]),
                        "departuretime": rng.choice([None, *range(0, 15000, 60)]),
                        "isvirtual": rng.choice([False] * 8 + [True, None]),
                    }
                )
        self.places = stops + [
            {"id": area_id, "isarea": True, "isfarestation": True}
            for area_id in self.origins
        ]
        self.real = [
            journey for journey in self.journeys if journey["isvirtual"] is False
        ]

    def stored(self, spark):
        timings = [
            {
                "timedemandgroupref": profile_id,
                "pointorder": order,
                "totaldrivetime": drive_time,
                "stopwaittime": dwell_time,
            }
            for (profile_id, order), (drive_time, dwell_time) in self.timings.items()
        ]
        return make_timetable(
            spark,
            stopplace=self.places,
            pointinjourneypattern=self.points,
            pointintimedemandgroup=timings,
            journey=self.journeys,
            availabilitycondition=[
                make_calendar(1, [15]),
                make_calendar(2, [16], superseded=(15,)),
            ],
        )

    def served(self, pattern_id: int) -> list[dict]:
        return [
            {**point, "station": self.station[point["pointref"]]}
            for point in self.points
            if point["journeypatternref"] == pattern_id
            and point["pointref"] in self.station
        ]

    def calls(self, journey: dict) -> list[dict]:
        start_time = journey["departuretime"] or 0
        return [
            {
                **point,
                "arrival": start_time + timing[0],
                "departure": start_time + sum(timing),
            }
            for point in self.served(journey["journeypatternref"])
            if (
                timing := self.timings.get(
                    (journey["timedemandgroupref"], point["pointorder"])
                )
            )
        ]


@pytest.fixture(scope="module")
def network() -> RandomNetwork:
    return RandomNetwork(seed=7)


def relax_edges(labels: dict, edges: list[tuple], get_candidate_label) -> dict:
    """Relax every edge (src, dst, *edge_attrs) until no label improves."""
    while True:
        previous_labels = dict(labels)
        for src, dst, *edge_attrs in edges:
            if (
                src in labels
                and (candidate := get_candidate_label(labels[src], *edge_attrs))
                is not None
            ):
                labels[dst] = min(labels.get(dst, candidate), candidate)
        if labels == previous_labels:
            return labels


def reference_components(nodes, edges: list[tuple]) -> list[tuple]:
    labels = relax_edges(
        {node: node for node in nodes},
        edges + [edge[::-1] for edge in edges],
        lambda label: label,
    )
    sizes = Counter(labels.values())
    return sorted((node, label, sizes[label]) for node, label in labels.items())


def get_ride_pairs(calls: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (src, dst)
        for src, dst in combinations(calls, 2)
        if src["forboarding"] and dst["foralighting"]
    ]


def test_connected_components(spark, network):
    edges = [
        (src["station"], dst["station"])
        for pattern_id in range(NUM_PATTERNS)
        for src, dst in pairwise(network.served(pattern_id))
    ]
    assert collect_sorted(
        components.find_connected_components(network.stored(spark))
    ) == reference_components(network.station.values(), edges)


def test_long_path_graph_is_one_component(spark):
    components_df = components.label_components(
        spark.range(3002).toDF("node"),
        spark.range(3000).selectExpr("id + 1 AS a", "id + 2 AS b"),
    )
    assert collect_sorted(components_df.drop("node").distinct()) == [(0, 1), (1, 3001)]


def test_fewest_boardings(spark, network):
    points_per_journey = [
        network.served(journey["journeypatternref"]) for journey in network.real
    ]
    journey_counts = Counter(
        station
        for points in points_per_journey
        for station in {point["station"] for point in points}
    )
    origin = min(
        journey_counts, key=lambda station: (-journey_counts[station], station)
    )
    edges = [
        (src["station"], dst["station"])
        for points in points_per_journey
        for src, dst in get_ride_pairs(points)
    ]
    expected = relax_edges({origin: 0}, edges, lambda boardings: boardings + 1)
    assert max(expected.values()) > 3
    assert collect_sorted(reach.fewest_boardings(network.stored(spark))) == sorted(
        (*item, origin) for item in expected.items()
    )


def test_fewest_boardings_converges_on_long_paths(spark):
    timetable = make_timetable(
        spark,
        stopplace=[{"id": stop_id} for stop_id in range(27)],
        pointinjourneypattern=[
            point for i in range(26) for point in pattern(i, [i, i + 1])
        ],
        journey=[{"id": i, "journeypatternref": i} for i in range(26)],
    )
    assert collect_sorted(reach.fewest_boardings(timetable)) == [
        (stop_id, stop_id - 1, 1) for stop_id in range(1, 27)
    ]


def test_shortest_ride_times(spark, network):
    edges = [
        (src["station"], dst["station"], max(dst["arrival"] - src["departure"], 0))
        for journey in network.real
        for src, dst in pairwise(network.calls(journey))
    ]
    expected = relax_edges(
        {origin: (0, origin) for origin in network.origins},
        edges,
        lambda label, cost: (label[0] + cost, label[1]),
    )
    timetable = network.stored(spark)
    actual = collect_sorted(
        reach.shortest_ride_times(timetable, reach.get_fare_stations(timetable))
    )
    assert len(expected) > 40
    assert actual == sorted((station, *label) for station, label in expected.items())


def test_earliest_arrivals(spark, network):
    scheduled_journeys = [
        journey
        for journey in network.real
        if journey["departuretime"] is not None
        and journey["availabilityconditionref"] == 1
    ]
    edges = [
        (src["station"], dst["station"], src["departure"], dst["arrival"])
        for journey in scheduled_journeys
        for src, dst in get_ride_pairs(network.calls(journey))
    ]

    def get_candidate_label(label, departure, arrival):
        return (arrival, arrival + CHANGE) if label[1] <= departure <= arrival else None

    expected = relax_edges(
        dict.fromkeys(network.origins, (START, START)), edges, get_candidate_label
    )
    timetable = network.stored(spark)
    actual = collect_sorted(
        reach.earliest_arrivals(
            timetable, reach.get_fare_stations(timetable), march_date(15), START, CHANGE
        )
    )
    assert len(expected) > 20
    assert actual == sorted(
        (station, arrival) for station, (arrival, _) in expected.items()
    )


def test_searches_in_an_empty_network_reach_only_their_origins(spark):
    timetable = make_timetable(spark)
    assert reach.fewest_boardings(timetable).isEmpty()
    assert collect_sorted(
        reach.earliest_arrivals(
            timetable, make_dataframe(spark, station=[4]), march_date(15), START
        )
    ) == [(4, START)]


def make_scattered_places(isarea: bool) -> list[dict]:
    """Generate places near a pole, the antimeridian and (0, 0), plus closely spaced dense clusters and invalid rows."""
    rng = random.Random(5)

    def jitter(value: float, max_offset: float) -> float:
        return value + rng.uniform(-max_offset, max_offset)

    coordinates = [(90 - abs(jitter(0, 0.004)), jitter(0, 180)) for _ in range(50)]
    coordinates += [
        (jitter(-17, 0.003), (jitter(0, 0.003) % 360) - 180) for _ in range(50)
    ]
    coordinates += [(jitter(0, 0.007), jitter(0, 0.007)) for _ in range(220)]
    for gap, base_longitude in ((0.00129, 10), (0.00127, 20)):
        offsets = [jitter(0, 0.0002) for _ in range(60)]
        coordinates += [
            (offset + side * gap, base_longitude + offset)
            for offset in offsets
            for side in (0, 1)
        ]
        coordinates += [
            (offset + gap / 2, base_longitude + offset - gap / 2)
            for offset in offsets[::3]
        ]
    coordinates += [(51.0, 7.0)] * 8 + [(None, 7.0), (51.0, 367.0), (math.nan, 7.0)]
    places = [
        {
            "id": place_id,
            "operator_id": str(place_id),
            "isarea": isarea,
            "latitude": latitude,
            "longitude": longitude,
        }
        | {"stoparearef": rng.choice([None, 5000, 5000, 5001 + place_id // 3])}
        for place_id, (latitude, longitude) in enumerate(coordinates)
    ]
    places[100]["operator_id"], places[101]["operator_id"] = None, "102"
    return places


def get_latest_places(places: list[dict]) -> list[dict]:
    return list(
        {
            place["operator_id"]: place for place in places if place["operator_id"]
        }.values()
    )


def find_pairs_within(
    places: list[dict], radius_metres: float
) -> list[tuple[dict, dict, float]]:
    def to_unit_vector(place):
        latitude = math.radians(place["latitude"])
        longitude = math.radians(place["longitude"])
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    valid_places = [
        place
        for place in places
        if place["latitude"] is not None
        and abs(place["latitude"]) <= 90
        and abs(place["longitude"]) <= 180
    ]
    chords = (
        (left, right, math.dist(to_unit_vector(left), to_unit_vector(right)))
        for left, right in combinations(valid_places, 2)
    )
    arcs = (
        (left, right, 2 * 6_371_000 * math.asin(min(chord / 2, 1)))
        for left, right, chord in chords
    )
    return [pair for pair in arcs if pair[2] <= radius_metres]


def test_nearby_stops(spark, configure):
    configure({HOT_KEY_THRESHOLD_CONF: "5000"})
    places = make_scattered_places(isarea=False)
    expected = {
        (left["id"], right["id"]): distance_metres
        for left, right, distance_metres in find_pairs_within(
            get_latest_places(places), 150
        )
        if left["stoparearef"] is None or left["stoparearef"] != right["stoparearef"]
    }
    actual = collect_sorted(
        proximity.find_nearby_stops(make_timetable(spark, stopplace=places), 150)
    )
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=1e-6)


def test_stop_area_clusters(spark):
    places = make_scattered_places(isarea=True)
    edges = [
        (left["id"], right["id"])
        for left, right, _ in find_pairs_within(get_latest_places(places), 100)
    ]
    expected = reference_components(
        [place["id"] for place in get_latest_places(places)], edges
    )
    assert (
        collect_sorted(
            proximity.cluster_stop_areas(make_timetable(spark, stopplace=places), 100)
        )
        == expected
    )


def test_similar_patterns(spark):
    rng = random.Random(11)
    pattern_stops = {
        pattern_id: [0, *rng.choices(range(1, 12), k=rng.choice([0, 3, 6, 15]))]
        for pattern_id in range(120)
    }
    pattern_lines = {
        pattern_id: rng.choice([None, 1, 1, 2, 3]) for pattern_id in pattern_stops
    }
    timetable = make_timetable(
        spark,
        stopplace=[{"id": stop_id} for stop_id in range(12)],
        journeypattern=[
            {"id": pattern_id, "routeref": pattern_id} for pattern_id in pattern_stops
        ],
        line_route=[
            {"id": pattern_id, "lineref": line_id}
            for pattern_id, line_id in pattern_lines.items()
        ],
        pointinjourneypattern=[
            point
            for pattern_id, stop_ids in pattern_stops.items()
            for point in pattern(pattern_id, stop_ids)
        ],
    )
    expected = []
    for left, right in combinations(
        [pattern_id for pattern_id in pattern_stops if pattern_lines[pattern_id]], 2
    ):
        intersection_size = len(set(pattern_stops[left]) & set(pattern_stops[right]))
        union_size = len({*pattern_stops[left], *pattern_stops[right]})
        if (
            pattern_lines[left] != pattern_lines[right]
            and 5 * intersection_size >= 4 * union_size
        ):
            expected.append(
                (left, right, intersection_size, intersection_size / union_size)
            )
    assert collect_sorted(similarity.find_similar_patterns(timetable)) == expected


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_hot_key_pairs_are_distributed_across_partitions(
    spark, configure, broadcast_bytes
):
    configure(
        {
            HOT_KEY_THRESHOLD_CONF: "100",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        }
    )
    colocated_stops = [
        {
            "id": n,
            "operator_id": str(n),
            "stoparearef": 1000 + n % 2,
            "latitude": 51.0,
            "longitude": 7.0,
        }
        for n in range(300)
    ]
    timetable = make_timetable(
        spark,
        stopplace=colocated_stops,
        line_route=[{"id": line_id, "lineref": line_id} for line_id in (0, 1)],
        journeypattern=[{"id": n, "routeref": n % 2} for n in range(300)],
        pointinjourneypattern=[
            point for n in range(300) for point in pattern(n, [0, 1])
        ],
    )
    for pairs_df in (
        proximity.find_nearby_stops(timetable),
        similarity.find_similar_patterns(timetable),
    ):
        partition_sizes = Counter(collect_sorted(pairs_df, "spark_partition_id()"))
        assert (
            partition_sizes.total() == 150 * 150
            and max(partition_sizes.values()) < partition_sizes.total() / 3
        )
