import csv
from dataclasses import replace
from itertools import product

import pytest

from taktline.operators.gtfs import blocks, services
from taktline.operators.gtfs.feeds import ActiveFeed
from taktline.queries.example import FEED_CONFIG
from taktline.sources import gtfs_csv
from taktline.tables import LazyTables
from tests.builders import (
    make_calendar,
    make_dataframe,
    pattern,
    make_timing_profile,
    collect_sorted,
    make_timetable,
    values,
)


def make_running_feed(spark, config=FEED_CONFIG, **records) -> ActiveFeed:
    return ActiveFeed(
        make_timetable(
            spark, **{"availabilitycondition": [make_calendar(1, [15])], **records}
        ),
        config,
    )


def test_csv_round_trips_special_characters_and_small_floats(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        " padded\t",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        '#\0"',
        "🚋",
        "null",
        None,
    ]
    df = make_dataframe(
        spark,
        text=texts,
        id=list(range(len(texts))),
        degrees=[0.00001, -1.5e-9, None, *[51.123456] * 9],
    )
    gtfs_csv.write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert collect_sorted(
        gtfs_csv.read_csv(spark, [str(tmp_path / "out")], df.schema)
    ) == collect_sorted(df)
    with next((tmp_path / "out").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        records = list(csv.DictReader(file))
    assert [record["text"] for record in records] == [text or "" for text in texts]
    assert [record["degrees"] for record in records[:4]] == [
        "0.00001",
        "-0.0000000015",
        "",
        "51.123456",
    ]


def test_calendars_differing_only_outside_feed_window_share_service_id(spark):
    calendars = [
        make_calendar(1, [13, 14, 20]),
        make_calendar(2, [14, 20, 21], superseded=(15,), operator_id="RAIL:2"),
        make_calendar(3, [14], operator_id=None),
        make_calendar(4, [14, 20], datasource="EXT"),
        make_calendar(5, [13, 21], operator_id="net:5"),
    ]
    service_ids_df = services.assign_service_ids(
        make_running_feed(spark, availabilitycondition=calendars).calendars
    )
    assert collect_sorted(service_ids_df, "availabilityconditionref", "service_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_block_overlap_detection_and_id_assignment(spark):
    departures = {
        "NET:a touching": [0, 100, None],
        "NET:b overlapping": [0, 99],
        "NET:c tied later": [0, 50, 50],
        "NET:d tied first": [0, 0, 50],
        "NET:e alone": [0],
        "other": [0, 100],
    }
    journeys = [
        {"blockref": block, "departuretime": time}
        for block, times in departures.items()
        for time in times
    ]
    journeys[-1]["privatecode"] = "COACH:1ä2:9"
    timetable = make_timetable(
        spark,
        journey=[
            {"id": journey_id, **journey} for journey_id, journey in enumerate(journeys)
        ],
        pointintimedemandgroup=make_timing_profile(1, [0, 100, 90]),
    )
    conflicts = [
        count
        for _, count in collect_sorted(
            blocks.check_block_overlaps(timetable), "blockref", "conflicts"
        )
    ]
    assert conflicts == [0, 1, 0, 1, 0, 0]
    block_ids = [
        block_id
        for _, block_id in collect_sorted(
            blocks.block_ids(timetable, FEED_CONFIG), "trip_id", "block_id"
        )
    ]
    assert block_ids == [3, 3, 3, None, None, 8, 8, 8, None, None, None, None, None, 14]


def test_route_shape_requires_more_than_one_and_a_half_points_per_stop(spark):
    def make_route(route_id, num_points):
        return {
            "id": route_id,
            "points": [
                {"pointorder": order, "latitude": 1.0, "longitude": 2.0}
                for order in range(num_points)
            ],
        }

    feed = make_running_feed(
        spark,
        line_route=[
            make_route(1, 3),
            make_route(2, 4),
            make_route(3, 4),
            make_route(4, 9),
        ],
        journeypattern=[
            {"id": pattern_id, "routeref": route_id}
            for pattern_id, route_id in {1: 1, 2: 2, 3: 3, 4: 3, 5: 4}.items()
        ],
        pointinjourneypattern=pattern(1, [1, 2])
        + pattern(2, [1, 2])
        + pattern(3, [1, 2])
        + pattern(4, [1, 2, 3]),
    )
    assert values(feed.detailed_routes, "shape_id") == [2]


def test_accessibility_codes(spark):
    flags = list(product([None, False, True], repeat=2))
    journeys = [
        {
            "id": journey_id,
            "lowfloor": low_floor,
            "hasliftorramp": has_lift,
            "bicycleallowed": low_floor,
        }
        for journey_id, (low_floor, has_lift) in enumerate(flags)
    ]
    journeys += [{"id": 98, "isvirtual": None}, {"id": 99, "isvirtual": True}]
    trips_df = make_running_feed(spark, journey=journeys).unblocked_trips
    _, wheelchair_codes, bike_codes = zip(
        *collect_sorted(trips_df, "trip_id", "wheelchair_accessible", "bikes_allowed")
    )
    assert wheelchair_codes == (0, 2, 1, 2, 2, 1, 1, 1, 1)
    assert bike_codes == (None, None, None, 2, 2, 2, 1, 1, 1)


def test_stop_times(spark):
    points = pattern(1, [1, 2, 1, 1, 1])
    points[0] |= {
        "foralighting": False,
        "destinationdisplayref": 7,
        "destination": "The trip's own",
    }
    points[2] |= {
        "requeststop": True,
        "destinationdisplayref": 8,
        "destination": " Depot\t ",
    }
    feed = make_running_feed(
        spark,
        journey=[{"id": 1, "departuretime": 359_990}, {"id": 2, "ondemand": True}],
        journeypattern=[{"destinationdisplayref": 7}],
        pointinjourneypattern=points,
        pointintimedemandgroup=make_timing_profile(1, [0, 5, 10]),
        stopplace=[{"id": 1}, {"id": 2, "isscheduled": False}],
    )
    columns = (
        "trip_id",
        "stop_sequence",
        "arrival_time",
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
    )
    assert collect_sorted(feed.stop_times, *columns) == [
        (1, 1, "99:59:50", None, 0, 1),
        (1, 3, "100:00:00", "Depot\t", 3, 3),
        (2, 1, None, None, 2, 1),
        (2, 3, None, "Depot\t", 2, 2),
    ]


def test_parent_stations_and_fare_zones(spark):
    stops = {
        1: ("NET:1", "Unserved"),
        2: ("PORT:2", "Pier"),
        3: ("ZONE:3", "Listed"),
        4: ("RAIL:4", None),
        5: ("CITY:5", "Unserved"),
    }
    feed = make_running_feed(
        spark,
        replace(FEED_CONFIG, parentless_names=("Listed",)),
        journey=[{}],
        pointinjourneypattern=pattern(1, [2, 3, 4, 5]),
        pointintimedemandgroup=make_timing_profile(1, [0, 1, 2]),
        stopplace=[
            *(
                {
                    "id": stop_id,
                    "operator_id": operator_id,
                    "name": name,
                    "stoparearef": 10 + stop_id,
                }
                for stop_id, (operator_id, name) in stops.items()
            ),
            *(
                {
                    "id": 10 + stop_id,
                    "isarea": True,
                    "operator_id": f"area {stop_id}",
                    "isfarestation": True,
                }
                for stop_id in stops
            ),
        ],
    )
    assert collect_sorted(feed.stops, "stop_id", "parent_station", "zone_id") == [
        ("1", "stoparea:11", None),
        ("2", None, None),
        ("3", None, "ZONE:3"),
        ("4", None, "area 4"),
        ("stoparea:11", None, "area 1"),
    ]


def test_lazy_tables_cache_build_failures():
    attempts = []

    def fail_build(table_name):
        attempts.append(table_name)
        raise OSError("no space left")

    tables = LazyTables(["stop_times"], fail_build)
    for _ in range(2):
        with pytest.raises(OSError):
            tables["stop_times"]
    assert attempts == ["stop_times"]
