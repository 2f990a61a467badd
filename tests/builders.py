"""Builders for small test tables. Tests specify only the relevant columns; the rest get default values."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taktline import schemas
from taktline.config import DeliveryConfig
from taktline.operators.convert.model import Conversion
from taktline.plans.warehouse import Warehouse
from taktline.tables import LazyTables, Tables

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

_DEFAULTS_BY_TYPE = {
    "bigint": 1,
    "int": 1,
    "string": "1",
    "boolean": True,
    "timestamp": NOON,
    "date": NOON.date(),
    "binary": b"",
}
_DEFAULTS_BY_NAME = {
    "isarea": False,
    "isscheduled": True,
    "isvirtual": False,
    "stopwaittime": 0,
    "datasource": "NET",
}


def march_date(day: int) -> date:
    return date(2024, 3, 1) + timedelta(days=day - 1)


def make_table(
    spark: SparkSession, schema: StructType, records: list[dict]
) -> DataFrame:
    defaults = {
        field.name: _DEFAULTS_BY_TYPE[field.dataType.simpleString()]
        for field in schema
        if not field.nullable
    }
    assert all(set(record) <= set(schema.names) for record in records)
    arrow_table = pa.Table.from_pylist(
        [defaults | _DEFAULTS_BY_NAME | record for record in records],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)


def make_dataframe(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_timetable(spark: SparkSession, **records: list[dict]) -> Tables:
    return LazyTables(
        schemas.TIMETABLE,
        lambda name: make_table(spark, schemas.TIMETABLE[name], records.get(name, [])),
    )


def make_warehouse(spark: SparkSession, root, **records: list[dict]) -> Warehouse:
    warehouse = Warehouse(spark, str(root))
    warehouse.publish(
        {
            name: make_table(spark, schemas.WAREHOUSE[name], rows)
            for name, rows in records.items()
        }
    )
    return warehouse


def staging(spark: SparkSession, **records: list[dict]) -> Tables:
    return LazyTables(
        schemas.STAGING,
        lambda name: make_table(spark, schemas.STAGING[name], records.get(name, [])),
    )


def make_conversion(spark: SparkSession, **records: list[dict]) -> Conversion:
    return Conversion.of_one(staging(spark, **records), "X", DeliveryConfig())


def make_calendar(
    condition_id: int,
    available: list[int],
    superseded: tuple[int, ...] = (),
    **overrides,
) -> dict:
    """Build an availability condition for the default ``NET`` data source. Day 1 is 1 March 2024."""
    entries = [
        {"validdate": march_date(day), "isavailable": day in available}
        for day in (*available, *superseded)
    ]
    return {
        "id": condition_id,
        "operator_id": f"NET:{condition_id}",
        "validdays": entries,
        **overrides,
    }


def pattern(pattern_id: int, stops: list[int]) -> list[dict]:
    return [
        {"journeypatternref": pattern_id, "pointorder": order, "pointref": stop}
        for order, stop in enumerate(stops, 1)
    ]


def make_timing_profile(profile_id: int, offsets: list[int]) -> list[dict]:
    return [
        {
            "timedemandgroupref": profile_id,
            "pointorder": order,
            "totaldrivetime": offset,
        }
        for order, offset in enumerate(offsets, 1)
    ]


def make_two_stop_delivery(
    spark: SparkSession, second_stop_x: int | None = 7_010_000
) -> Tables:
    """Build the staging tables for a complete delivery with one trip between two stops, running 1-3 March."""
    return staging(
        spark,
        set_version=[
            {"period_date_from": march_date(1), "period_date_to": march_date(3)}
        ],
        branch=[{"branch_name": "Company"}],
        rec_lin_ber=[{}],
        set_vehicle_type=[{"veh_type_text": "Bus"}],
        set_day_attribute=[{}],
        day_type_2_day_attribute=[{}],
        calendar_of_the_company=[{"day": march_date(day)} for day in (1, 2, 3)],
        rec_stop=[
            {"stop_nr": stop, "stop_name": "Stop", "place": "Town"} for stop in (1, 2)
        ],
        rec_stopping_points=[
            {
                "stop_nr": stop,
                "stopping_point_pos_x": x,
                "stopping_point_pos_y": 51_000_000,
            }
            for stop, x in ((1, 7_000_000), (2, second_stop_x))
        ],
        lid_course=[{"line_consec_nr": stop, "stop_nr": stop} for stop in (1, 2)],
        lid_travel_time_type=[
            {"line_consec_nr": stop, "tt_rel": 60} for stop in (1, 2)
        ],
        rec_trip=[{"arr_stop_nr": 2}],
    )


def make_transfer(
    onward_journey_key: str | None, stop_key: str = "A", kind: int | None = None
) -> dict:
    return {
        "stop_key": stop_key,
        "onward_journey_key": onward_journey_key,
        "onward_stop_key": "A",
        "transfer_type": kind,
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (all columns by default) as tuples, sorted with nulls first."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]
