"""Scalability tests for broadcasts, per-task data volume and shuffles as tables grow."""

import gzip
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from taktline import schemas
from taktline.operators.analysis import quality, service
from taktline.operators.gtfs.feeds import FullFeed
from taktline.plans import stage
from taktline.queries.example import FEED_CONFIG, LOAD_OPTIONS, RETENTION_CONFIG
from taktline.session import (
    COMPRESSION_FACTOR_SETTING,
    FILE_COMPRESSION_FACTOR,
    small_broadcasts,
    unpacked_sizes,
)
from taktline.sources import din
from taktline.sources.store import Release
from taktline.streaming import deliveries
from tests.builders import (
    make_calendar,
    march_date,
    pattern,
    make_timing_profile,
    collect_sorted,
    make_warehouse,
    make_table,
    make_timetable,
)
from tests.comparison import get_physical_plan

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


def count_operators_with_input(operator: str, column: str, *plans: str) -> int:
    """Count the physical plan operators of the given type that have `column` as an input."""
    return len(re.findall(rf"\) {operator}\nInput .*\b{column}#", "\n".join(plans)))


def file_bytes(release: Release, table_name: str) -> int:
    return sum(
        part_file.stat().st_size
        for part_file in Path(release.folders(table_name)[0]).glob("*.parquet")
    )


def test_compression_factor_is_restored_on_outermost_exit_and_respects_session_config(
    spark, configure
):
    with pytest.raises(InterruptedError), unpacked_sizes(spark):
        with unpacked_sizes(spark):
            pass
        assert (
            float(spark.conf.get(COMPRESSION_FACTOR_SETTING)) == FILE_COMPRESSION_FACTOR
        )
        raise InterruptedError
    assert spark.conf.get(COMPRESSION_FACTOR_SETTING, None) is None
    configure({COMPRESSION_FACTOR_SETTING: "3.0"})
    with unpacked_sizes(spark):
        assert spark.conf.get(COMPRESSION_FACTOR_SETTING) == "3.0"
    assert spark.conf.get(COMPRESSION_FACTOR_SETTING) == "3.0"


@pytest.mark.parametrize(
    ("own", "held"),
    [
        ({}, ["1048576", None]),
        (
            {BROADCAST_SETTING: "64MB", ADAPTIVE_BROADCAST_SETTING: "30m"},
            ["1048576", "1048576"],
        ),
        ({BROADCAST_SETTING: "-1", ADAPTIVE_BROADCAST_SETTING: "256k"}, ["-1", "256k"]),
    ],
)
def test_broadcast_thresholds_are_capped_and_restored_on_outermost_exit(
    spark, own, held
):
    session = spark.newSession()
    for key, value in own.items():
        session.conf.set(key, value)
    config_keys = (BROADCAST_SETTING, ADAPTIVE_BROADCAST_SETTING)
    with pytest.raises(InterruptedError), small_broadcasts(session):
        with small_broadcasts(session):
            pass
        assert [session.conf.get(key, None) for key in config_keys] == held
        raise InterruptedError
    assert [session.conf.get(key, None) for key in config_keys] == [
        own.get(key) for key in config_keys
    ]


def test_daily_load_effects_does_not_broadcast_calendars(spark):
    before = make_timetable(
        spark, journey=[{}], availabilitycondition=[make_calendar(1, [1, 2])]
    )
    after = make_timetable(
        spark,
        journey=[{}, {"id": 2, "availabilityconditionref": 2}],
        availabilitycondition=[
            make_calendar(1, [1], superseded=(2,)),
            make_calendar(2, [2, 3]),
        ],
    )
    effects_df = service.daily_load_effects(before, after)
    assert "Broadcast" not in get_physical_plan(effects_df)
    assert collect_sorted(effects_df) == [
        ("NET", march_date(1), 1, 0, 0),
        ("NET", march_date(2), 0, 1, 1),
        ("NET", march_date(3), 0, 0, 1),
    ]


def test_full_feed_does_not_shuffle_stop_times_for_headsigns(
    spark, configure, written_plans
):
    configure({BROADCAST_SETTING: "-1"})
    timetable = make_timetable(
        spark,
        journey=[{"departuretime": 0}],
        journeypattern=[{"destinationdisplayref": 1}],
        pointinjourneypattern=[{"destinationdisplayref": 2, "destination": "Depot"}],
        pointintimedemandgroup=make_timing_profile(1, [60]),
        stopplace=[{"id": 1}],
    )
    assert collect_sorted(
        FullFeed(timetable, FEED_CONFIG).stop_times, "arrival_time", "stop_headsign"
    ) == [("00:01:00", "Depot")]
    assert count_operators_with_input("Exchange", "arrives", *written_plans) == 1


def test_defects_are_found_across_untimed_stop_without_hash_join(spark):
    timings = make_timing_profile(1, [100, 0, 40, 50, 60])
    distances_metres = [0, 10, 20, 5000, None]
    timetable = make_timetable(
        spark,
        journey=[{}],
        stopplace=[{"id": 1}],
        pointinjourneypattern=[
            {**point, "distancefromstartroute": distance}
            for point, distance in zip(pattern(1, [1] * 5), distances_metres)
        ],
        pointintimedemandgroup=[timings[0], *timings[2:]],
    )
    defects_df = quality.find_timetable_defects(timetable)
    assert "HashJoin" not in get_physical_plan(defects_df)
    actual = collect_sorted(defects_df, "pointorder", "defect", "run_seconds")
    assert actual == [
        (2, "no_timing", None),
        (3, "backwards", -60),
        (4, "too_fast", 10),
    ]


def test_journeys_are_shuffled_once_for_pattern_and_calendar_lookups(
    spark, tmp_path, configure
):
    configure({BROADCAST_SETTING: "-1"})
    warehouse = make_warehouse(
        spark,
        tmp_path,
        journey=[
            {"operator_id": "a"},
            {"id": 2, "operator_id": "b", "availabilityconditionref": 9},
        ],
        journeypattern=[{"operator_id": "p"}],
        availabilitycondition=[make_calendar(1, [1, 2])],
    )
    summary_df = service.summarize_journeys(warehouse.draft())
    shuffle_keys = re.findall(
        r"Exchange\nInput .*departuretime#.*\n.*hashpartitioning\((\w+)#",
        get_physical_plan(summary_df),
    )
    # The shuffle on id is needed for notices and transfers.
    assert shuffle_keys == ["_combination_hash", "id"]
    assert collect_sorted(summary_df, "operator_id", "pattern_key", "service_days") == [
        ("a", "p", 2),
        ("b", "p", 0),
    ]


def test_daily_journeys_are_counted_without_broadcasting_calendars(spark):
    timetable = make_timetable(
        spark,
        journey=[{"id": 1}, {"id": 2}],
        availabilitycondition=[make_calendar(1, [1], superseded=(2,))],
    )
    daily_counts_df = service.datasource_daily_journeys(timetable)
    assert "Broadcast" not in get_physical_plan(daily_counts_df)
    assert collect_sorted(daily_counts_df) == [("NET", march_date(1), 2)]


def test_distinct_count_partitions_scale_with_file_size(spark, monkeypatch):
    monkeypatch.setattr(din, "CELLS_PER_TASK", 100)
    for row_count in (1200, 2400):
        text = "A;B;C\n" + "".join(f"{i % 700:03d};x;\n" for i in range(row_count))
        files_df = make_table(
            spark,
            schemas.DELIVERY_FILES,
            [{"file_name": "other.din", "file_bytes": text.encode()}],
        )
        profile_df = din.profile_columns(din.split_files_into_blocks(files_df))
        (num_partitions,) = re.findall(
            r"hashpartitioning\(.*text#\d+, (\d+)\)", get_physical_plan(profile_df)
        )
        assert int(num_partitions) >= 3 * row_count / 100
        assert collect_sorted(profile_df.drop(*din.FILE_KEY, "table_name")) == [
            ("a", row_count, row_count, 700, "699"),
            ("b", row_count, row_count, 1, "x"),
            ("c", row_count, 0, 0, None),
        ]


def test_datasource_is_added_to_staged_rows_without_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    configure({BROADCAST_SETTING: "1"})
    captured_dfs = []
    monkeypatch.setattr(
        deliveries,
        "load_deliveries",
        lambda draft, staging, *_: captured_dfs.append(staging["set_version"]),
    )
    files = [
        {"file_id": file_id, "file_name": file_name, "file_bytes": b"VERSION\n7\n"}
        for file_id, file_name in enumerate(stage.KNOWN_FILES)
    ]
    draft = make_warehouse(spark, tmp_path).draft()
    deliveries.import_complete_deliveries(
        make_table(spark, schemas.DELIVERY_FILES, files), draft
    )
    (versions_df,) = captured_dfs
    assert not count_operators_with_input(
        "Exchange", "version", get_physical_plan(versions_df)
    )
    assert collect_sorted(versions_df, "datasource", "version") == [("D1", 7)]
