"""Queries that merge all or part of the staged delivery into the warehouse."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from taktline.config import SupersedeConfig
from taktline.functions.literals import first_matching_label, literal
from taktline.operators.analysis.service import (
    daily_load_effects,
    datasource_daily_journeys,
    summarize_journeys,
)
from taktline.operators.convert.linked import LinkedModel
from taktline.operators.merge import calendars, notices, transfers, versions
from taktline.operators.relational import aggregate, union_all
from taktline.plans import load, maintain
from taktline.queries import example
from taktline.sources.parquet import read_nested_delivery, read_table, read_timetable
from taktline.sources.scratch import materialize

SOURCE_STRATEGIES = (
    SupersedeConfig("datasource", "NET"),
    SupersedeConfig("datasource", "RAIL", date(2024, 4, 1)),
    SupersedeConfig("datasource", "ZONE", date(2024, 3, 25), date(2024, 4, 7)),
    SupersedeConfig("datasource", "PORT", todate=date(2024, 2, 29)),
)
UNIT_STRATEGIES = (
    SupersedeConfig("unitcode", "CITY:NORTH"),
    SupersedeConfig("unitcode", "ZONE:NORTH", date(2024, 4, 1)),
    SupersedeConfig("unitcode", "COACH:NORTH", date(2024, 3, 25), date(2024, 4, 7)),
    SupersedeConfig("unitcode", "COACH:NORTH", date(2024, 4, 1), date(2024, 4, 14)),
)
RANGE_STRATEGIES = (
    SupersedeConfig("datasource", "NET", date(2024, 3, 25), date(2024, 4, 7)),
    SupersedeConfig("unitcode", "CITY:NORTH", date(2024, 4, 1)),
)
YEAR_START = datetime(2024, 1, 1, tzinfo=UTC)


def import_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Import the delivery, superseding its datasource's existing data, and count journeys per datasource and day."""
    warehouse = example.new_warehouse(spark, seed=folder)
    return datasource_daily_journeys(
        load.import_delivery(
            read_nested_delivery(spark, folder),
            warehouse,
            example.PREFIX,
            example.LOAD_OPTIONS,
        )
    )


def import_delivery_range(spark: SparkSession, folder: str) -> DataFrame:
    """Import the delivery, superseding one date range and one business unit, and count journey changes per day."""
    warehouse = example.new_warehouse(spark, seed=folder)
    options = replace(example.LOAD_OPTIONS, strategies=RANGE_STRATEGIES)
    loaded = load.import_delivery(
        read_nested_delivery(spark, folder), warehouse, example.PREFIX, options
    )
    return daily_load_effects(read_timetable(spark, folder), loaded)


def import_timetable_model(spark: SparkSession, folder: str) -> DataFrame:
    """Import the timetable tables as another converter's model, and summarize notices and transfers per journey."""
    model = LinkedModel(read_timetable(spark, folder), share=materialize).tables()
    return summarize_journeys(
        load.import_model(
            model,
            example.new_warehouse(spark),
            replace(example.LOAD_OPTIONS, keep_ids=True),
        )
    )


def reload_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery twice into an empty warehouse, with an aborted, unpublished attempt in between.

    Return the final row counts. Master data is stored once, calendars twice, and the first load's days are superseded.
    """
    staging = read_nested_delivery(spark, folder)
    warehouse = example.new_warehouse(spark)
    reload_options = replace(
        example.LOAD_OPTIONS,
        load_id="second",
        loaded_at=example.LOADED_AT + timedelta(hours=1),
    )
    load.import_delivery(
        staging,
        warehouse,
        example.PREFIX,
        replace(example.LOAD_OPTIONS, load_id="first"),
    )
    with warehouse.draft() as aborted_draft:
        load.load_delivery(aborted_draft, staging, example.PREFIX, reload_options)
    published = load.import_delivery(staging, warehouse, example.PREFIX, reload_options)

    days = published["availabilitycondition"].selectExpr("inline(validdays)")
    dfs_by_item = {
        "operator": published["operator"],
        "line": published["line"],
        "route": published["line_route"],
        "stoppoint": published["stopplace"].filter("NOT isarea"),
        "stoparea": published["stopplace"].filter("isarea"),
        "condition": published["availabilitycondition"],
        "available_day": days.filter("isavailable"),
        "superseded_day": days.filter("NOT isavailable"),
    }
    return union_all(
        df.selectExpr(f"'{item}' AS item", "count(*) AS row_count")
        for item, df in dfs_by_item.items()
    )


def screen_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag previously imported versions in the delivery, and record invalid versions as rejected."""
    draft = example.new_warehouse(spark, seed=folder).draft()
    staging = example.create_conversion(spark, folder).staging
    version_statuses, valid_staging = load.reject_unusable_versions(
        draft, staging, example.DELIVERY_CONFIG, strict=False
    )
    existing_versions = versions.known_versions(draft).filter(
        f"datasource = {literal(example.PREFIX)}"
    )
    draft.put_all(
        {
            "known_versions": existing_versions,
            "usable_versions": valid_staging["set_version"],
        }
    )
    draft.publish()
    return version_statuses.drop("datasource")


def known_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions already delivered by each datasource so that a fetch can skip them."""
    return versions.known_versions(example.new_warehouse(spark, seed=folder).draft())


def upsert_stop_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming stop areas, reusing unchanged ones (ignoring coordinates) and appending the rest."""
    warehouse = example.new_warehouse(spark, seed=folder)
    areas = maintain.upsert_stop_areas(
        warehouse, example.create_conversion(spark, folder), example.LOADED_AT
    )
    return areas.selectExpr(
        "operator_id", "name", "town", "reused_id", "action", "revisions"
    )


def upsert_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming stop points, creating a new revision when the name, location or parent area changes."""
    warehouse = example.new_warehouse(spark, seed=folder)
    points = maintain.upsert_stop_points(
        warehouse, example.create_conversion(spark, folder), example.LOADED_AT
    )
    return points.selectExpr("operator_id", "area_id", "reused_id", "action")


def upsert_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming routes, writing points only for new ones, and compare incoming and stored point counts."""
    warehouse = example.new_warehouse(spark, seed=folder)
    delivery = example.create_conversion(spark, folder)
    routes = maintain.upsert_routes(warehouse, delivery)
    missing_coords_expr = (
        "count_if(latitude IS NULL OR longitude IS NULL) AS unplaced_points"
    )
    incoming_counts = aggregate(
        delivery.pointinroute,
        ["routeref AS operator_id"],
        "count(*) AS delivered_points",
        missing_coords_expr,
    )
    stored_counts = warehouse.published()["line_route"].selectExpr(
        "id", "CAST(coalesce(array_size(points), 0) AS BIGINT) AS points_after"
    )
    return (
        routes.join(incoming_counts, "operator_id")
        .join(stored_counts, "id")
        .selectExpr(
            "operator_id",
            "line_key",
            "reused_id",
            "if(reused_id IS NULL, 'inserted', 'reused') AS action",
            "delivered_points",
            "unplaced_points",
            "points_after",
        )
    )


def upsert_timing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming timing profiles, deduplicating by content so that each new profile is stored once."""
    warehouse = example.new_warehouse(spark, seed=folder)
    profiles = maintain.upsert_timing_profiles(
        warehouse, example.create_conversion(spark, folder, share=materialize)
    )
    action_expr = first_matching_label(
        {"reused": "reused_id IS NOT NULL", "inserted": "profile_key = first_key"},
        otherwise="'shared'",
    )
    return profiles.selectExpr(
        "profile_key", "reused_id", f"{action_expr} AS action", "point_count"
    )


def upsert_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming journey patterns by key and stop sequence, creating a new revision on any change."""
    warehouse = example.new_warehouse(spark, seed=folder)
    patterns = maintain.upsert_patterns(
        warehouse, example.create_conversion(spark, folder), example.LOADED_AT
    )
    return patterns.selectExpr(
        "operator_id", "point_count", "reused_id", "action", "unknown_stops"
    )


def load_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each trip's calendar, pattern, timing profile and category, and load it or drop it with a reason."""
    trips = maintain.load_journeys(
        example.new_store(spark, "journeys"),
        example.create_conversion(spark, folder),
        example.LOADED_AT,
    )
    return trips.selectExpr(
        "version", "line_nr", "trip_id", "departuretime AS departure_time", "outcome"
    )


def replace_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Replace existing journeys and their transfers with reloaded ones, reusing stored IDs to keep trip IDs stable."""
    return maintain.replace_journeys(
        example.new_warehouse(spark, seed=folder)
    ).selectExpr(
        "id",
        "source_id",
        "operator_id",
        "availabilityconditionref",
        "departuretime",
        f"{transfers.TRANSFER_COUNT_EXPR} AS transfer_count",
    )


def supersede_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Supersede service days by datasource (all, from a date or in a range), and return each day's availability flag."""
    after = maintain.supersede_days(
        example.new_warehouse(spark, seed=folder), SOURCE_STRATEGIES
    )
    return calendars.day_changes(
        read_table(spark, folder, "availabilitycondition"),
        after["availabilitycondition"],
    )


def supersede_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Supersede service days by business unit (all, from a date or in a range), and count remaining days per calendar."""
    after = maintain.supersede_days(
        example.new_warehouse(spark, seed=folder), UNIT_STRATEGIES
    )
    before = read_table(spark, folder, "availabilitycondition")
    return calendars.calendar_changes(before, after["availabilitycondition"])


def merge_notice_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Merge notice groups in two batches split at ``YEAR_START``, and label each group as kept, reused or added."""
    warehouse = example.new_warehouse(spark, seed=folder)
    journeys = read_table(spark, folder, "journey")
    before = maintain.merge_notices(
        warehouse, journeys.filter(f"loaded_at < {literal(YEAR_START)}")
    )
    after = maintain.merge_notices(
        warehouse, journeys.filter(f"loaded_at >= {literal(YEAR_START)}")
    )
    return notices.group_changes(before, after)


def load_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the natural keys of trip-to-trip transfers to IDs, and store the deduplicated transfers."""
    return maintain.load_transfers(example.new_warehouse(spark, seed=folder))[
        "journeytransfers"
    ]
