from datetime import UTC, date, datetime

import pytest

from taktline.functions import geo
from taktline.functions.dates import utc_date
from taktline.functions.keys import fingerprint
from taktline.functions.literals import literal, starts_with
from taktline.functions.modes import vehicle_mode
from taktline.operators import codecs
from taktline.operators.relational import aggregate
from tests.builders import make_dataframe, collect_sorted, values


def test_string_literals_round_trip_special_characters(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\",
        "' OR true --",
        "${spark.app.name}",
        "line\nbreak",
        "100\\%",
        "Straße 🚋",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_starts_with_matches_nothing_without_prefixes(spark):
    assert make_dataframe(spark, key=["a", None]).filter(starts_with("key")).isEmpty()


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    dates = (
        spark.range(1)
        .selectExpr(*(utc_date(literal(timestamp)) for timestamp in timestamps))
        .first()
    )
    assert list(dates) == [timestamp.date() for timestamp in timestamps]


def test_normalize_clock_parses_time_strings(spark):
    expected = {
        ("7:05", None): (25500, "07:05:00"),
        ("7:75", "0"): (29700, "08:15:00"),
        ("25:10:30", None): (90630, "25:10:30"),
        ("4:0:9", "4"): (360009, "100:00:09"),
        ("0:0", None): (0, "00:00:00"),
        **dict.fromkeys(
            [("7:", None), ("7.05", None), ("1:2:3:4", None), ("7:05\n", None)],
            (None, None),
        ),
        **dict.fromkeys(
            [("7:05", "-1"), ("7:05", "x"), ("12345:0", None), (None, "1")],
            (None, None),
        ),
    }
    clocks_df = make_dataframe(
        spark,
        clock=[clock for clock, _ in expected],
        shift=[shift for _, shift in expected],
    )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted(codecs.normalize_clock(clocks_df, "clock", "shift"))
    } == expected


def test_normalize_clock_applies_constant_day_shift_to_seconds(spark):
    shifted_df = codecs.normalize_clock(
        make_dataframe(spark, seconds=[61, None]), "seconds", day_shift="1"
    )
    assert collect_sorted(shifted_df, "total_seconds", "clock_time") == [
        (None, None),
        (86461, "24:01:01"),
    ]


def test_calendar_bitmaps_round_trip(spark):
    days = [
        [date(2024, 2, 27), date(2024, 2, 29), date(2024, 3, 1)],
        [date(2024, 1, 1)],
    ]
    calendars_df = make_dataframe(spark, id=[1, 2], days=days)
    encoded_df = codecs.pack_calendars(calendars_df)
    assert collect_sorted(encoded_df, "id", "validfrom", "bitmap") == [
        (1, days[0][0], "1011"),
        (2, days[1][0], "1"),
    ]
    assert collect_sorted(
        codecs.expand_calendars(encoded_df), "id", "day"
    ) == collect_sorted(calendars_df, "id", "explode(days)")
    assert codecs.find_packing_errors(encoded_df, "id").isEmpty()
    # Deliberately corrupt the bitmap: first shift a day, then drop one.
    for corrupt_bits in ("110", "100"):
        corrupted_df = encoded_df.selectExpr(
            "* EXCEPT (bitmap)", f"replace(bitmap, '101', '{corrupt_bits}') AS bitmap"
        )
        assert values(codecs.find_packing_errors(corrupted_df, "id"), "id") == [1]


def test_empty_bitmaps_expand_to_no_rows(spark):
    assert codecs.expand_calendars(
        make_dataframe(
            spark, validfrom=[date(2024, 1, 1)] * 3, bitmap=["000", "", None]
        )
    ).isEmpty()


def test_vehicle_modes(spark):
    expected = {
        "Bahnbus": "BUS",
        "Anruf-TAXI": "BUS",
        "SEV": "BUS",
        "sev": "sev",
        "STRAẞENBAHN": "TRAM",
        "U-Bahn Kurzzug": "METRO",
        "S-Bahn": "TRAIN",
        "Fährschiff": "BOAT",
        "Gondel": "Gondel",
        None: "BUS",
    }
    assert (
        dict(
            collect_sorted(
                make_dataframe(spark, text=list(expected)), "text", vehicle_mode("text")
            )
        )
        == expected
    )


def test_fingerprint_depends_on_content_not_row_order(spark):
    cases = {
        "plain": [(1, "a", None), (2, "b", "c")],
        "reordered": [(2, "b", "c"), (1, "a", None)],
        "null moved": [(1, None, "a"), (2, "b", "c")],
        "empty for null": [(1, "a", ""), (2, "b", "c")],
        "positions swapped": [(2, "a", None), (1, "b", "c")],
        "text shifted": [(1, "a", None), (2, "bc", "")],
    }
    names, positions, left, right = map(
        list, zip(*[(name, *row) for name, rows in cases.items() for row in rows])
    )
    entries_df = make_dataframe(
        spark, name=names, place=positions, one=left, other=right
    )
    hashes = dict(
        collect_sorted(
            aggregate(entries_df, ["name"], fingerprint("place", "one", "other"))
        )
    )
    assert hashes["plain"] == hashes["reordered"]
    assert len(set(hashes.values())) == len(cases) - 1


def test_geodesic_distances_match_published_values(spark):
    expected = {
        (51.0, 7.0, 51.0, 7.0): 0.0,
        (-37.951033417, 144.424867889, -37.652821139, 143.926495528): 54972.271,
        (0.0, 179.5, 0.0, -179.5): 111319.491,
        (0.0, 0.0, 0.0, 90.0): 10018754.171,
        (0.0, 0.0, 90.0, 0.0): 10001965.729,
        (40.6, -73.8, 51.6, -0.5): 5551759.400,
        (-30.0, 0.0, 29.9, 179.8): 19989832.828,
        (0.0, 0.0, 0.0, 180.0): 20003931.459,
        (90.0, 0.0, -90.0, 0.0): 20003931.459,
        (None, 7.0, 51.0, 7.0): None,
    }
    endpoints_df = make_dataframe(
        spark,
        **dict(zip(["lat_a", "lon_a", "lat_b", "lon_b"], map(list, zip(*expected)))),
    )
    points_df = endpoints_df.selectExpr(
        "*",
        f"{geo.ellipsoid_point('lat_a', 'lon_a')} AS p",
        f"{geo.ellipsoid_point('lat_b', 'lon_b')} AS q",
    )
    actual = {
        row[:4]: row[4]
        for row in collect_sorted(
            points_df, *endpoints_df.columns, geo.geodesic_metres("p", "q")
        )
    }
    assert actual == pytest.approx(expected, abs=0.002)
