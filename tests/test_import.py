"""Tests for the data written by loads and upserts."""

from dataclasses import replace

import pytest

from taktline import schemas
from taktline.config import DeliveryConfig
from taktline.operators import views
from taktline.operators.analysis.service import daily_load_effects, summarize_journeys
from taktline.operators.convert.model import Conversion
from taktline.queries import conversion, example
from taktline.sources.store import TableStore
from tests.builders import (
    make_calendar,
    pattern,
    make_timing_profile,
    collect_sorted,
    staging,
    make_timetable,
    make_transfer,
    values,
)


def make_external_model(spark, num_datasources: int = 1):
    """Build a model with two loadable journeys, one outdated and one untimed. Keys have no datasource prefix."""
    tables = make_timetable(
        spark,
        journey=[
            {"id": 1, "operator_id": "out", "departuretime": 1},
            {
                "id": 2,
                "operator_id": "out",
                "departuretime": 2,
                "notice_key": "K",
                "notices": ["b", None, "a", "b"],
                "transfers": [
                    make_transfer("back", kind=1),
                    make_transfer("back", kind=2),
                    make_transfer("untimed"),
                ],
            },
            {
                "id": 3,
                "operator_id": "back",
                "journeypatternref": 2,
                "isvirtual": True,
                "notices": ["keyless"],
            },
            {"id": 4, "operator_id": "untimed", "timedemandgroupref": 9},
        ],
        availabilitycondition=[
            make_calendar(1 + n, [1, 2], (3,), datasource=f"D{n}")
            for n in range(num_datasources)
        ],
        journeypattern=[
            {"id": 1, "operator_id": "P", "routeref": 1, "destination": "Hbf"},
            {"id": 2},
        ],
        pointinjourneypattern=pattern(1, [7, 8]),
        pointintimedemandgroup=make_timing_profile(1, [0, 60]),
        stopplace=[
            {"id": 6 + n, "operator_id": "A", "name": name}
            for n, name in enumerate(["old", "old", "new"])
        ],
        line_route=[
            {
                "lineref": 5,
                "line_key": "L",
                "color_text": "ffffff",
                "operatorref": 6,
                "operator_phone": "1",
            }
        ],
    )
    points_with_notices_df = tables["pointinjourneypattern"].selectExpr(
        "*",
        "'K' AS notice_key",
        "if(pointorder = 2, array('a'), NULL) AS notices",
        "DATE '2024-03-02' AS validthru",
    )
    return {**tables, "pointinjourneypattern": points_with_notices_df}


def convert_staged(staging_tables) -> Conversion:
    return Conversion.of_one(staging_tables, "X", DeliveryConfig())


def counts(release) -> dict[str, int]:
    return {
        name: release[name].count()
        for name in schemas.WAREHOUSE
        if name != "availabilitycondition"
    }


def test_deduplicated_profiles_are_each_written_once(
    spark, small, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    monkeypatch.setattr(example, "new_store", lambda *_: store)
    profiles_df = conversion.dedupe_timing_profiles(spark, small).select(
        "profile_hash", "point_count"
    )
    written_counts_df = (
        store.latest()["pointintimedemandgroup"].groupBy("profile_hash").count()
    )
    assert (
        collect_sorted(written_counts_df)
        == collect_sorted(profiles_df.distinct())
        != collect_sorted(profiles_df)
    )
