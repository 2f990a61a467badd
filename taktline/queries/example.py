"""Configuration for the example network, and input and output helpers for the queries."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from taktline.config import DeliveryConfig, FeedConfig, RetentionConfig
from taktline.operators.convert.model import Conversion
from taktline.plans.load import LoadOptions
from taktline.plans.warehouse import Warehouse
from taktline.sources.parquet import read_nested_delivery
from taktline.sources.scratch import new_scratch_path
from taktline.sources.store import TableStore
from taktline.tables import Share, unshared

PREFIX = "NET"
TODAY = date(2024, 3, 15)
LOADED_AT = datetime(2024, 3, 15, tzinfo=UTC)

DELIVERY_CONFIG = DeliveryConfig(language="de", timezone="Europe/Amsterdam")
LOAD_OPTIONS = LoadOptions(LOADED_AT, delivery=DELIVERY_CONFIG)
RETENTION_CONFIG = RetentionConfig(
    as_of=TODAY,
    exempt_journey_prefixes=("CITY:",),
    exempt_stop_prefixes=("RAIL",),
    latest_only_stop_prefixes=("RAIL:",),
)
FEED_CONFIG = FeedConfig(
    as_of=TODAY,
    home_prefix=PREFIX,
    publisher_name="Example Transit Data",
    publisher_url="http://www.example.com",
    feed_id="NL",
    feed_language="nl",
    excluded_datasources=("EXT",),
    block_journey_patterns=("COACH:1__:%",),
    parentless_prefixes=("PORT:",),
    stop_zone_sources=("ZONE",),
    area_zone_sources=("RAIL",),
    dump_block_prefixes=("RAIL:",),
)


def create_conversion(
    spark: SparkSession, folder: str, share: Share = unshared
) -> Conversion:
    """Create a ``Conversion`` for the staged delivery in ``folder``, using the home datasource prefix."""
    return Conversion.of_one(
        read_nested_delivery(spark, folder), PREFIX, DELIVERY_CONFIG, share
    )


def new_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store for one run's output."""
    return TableStore(spark, new_scratch_path(spark, label))


def new_warehouse(spark: SparkSession, seed: str | None = None) -> Warehouse:
    """Create a warehouse for one run, either empty or initialized from the timetable in ``seed``."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), seed)
