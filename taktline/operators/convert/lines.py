"""Build versions, operators, product categories and public lines."""

from pyspark.sql import DataFrame

from taktline.config import DeliveryConfig
from taktline.functions.keys import (
    CATEGORY_KEY,
    LINE,
    LINE_KEY,
    OPERATOR_KEY,
    VERSION,
    VERSION_KEY,
)
from taktline.functions.literals import literal
from taktline.functions.modes import DEFAULT_MODE, vehicle_mode
from taktline.operators.relational import aggregate, distinct, first_per_key
from taktline.operators.skew import lookup_join

VEHICLE_TYPE = (*VERSION, "veh_type_nr")


def build_versions(set_version: DataFrame, config: DeliveryConfig) -> DataFrame:
    """Build one row per timetable version, with its validity period."""
    order_by = "period_date_from NULLS LAST, period_date_to NULLS LAST, version_text NULLS LAST"
    return first_per_key(set_version, VERSION, order_by).selectExpr(
        f"{VERSION_KEY} AS operator_id",
        f"concat(version, ':', {literal(config.filename)}) AS privatecode",
        "datasource",
        "period_date_from AS startdate",
        "period_date_to AS enddate",
        "version_text AS description",
    )


def build_operators(branch: DataFrame, config: DeliveryConfig) -> DataFrame:
    """Build one operator per branch number, using the name from the highest version that lists it."""
    return first_per_key(
        branch, ["datasource", "branch_nr"], "version DESC, branch_name NULLS LAST"
    ).selectExpr(
        f"{OPERATOR_KEY} AS operator_id",
        "CAST(branch_nr AS STRING) AS privatecode",
        "branch_name AS name",
        f"{literal(config.website)} AS url",
        f"{literal(config.language)} AS language",
        f"{literal(config.timezone)} AS timezone",
    )


def build_product_categories(set_vehicle_type: DataFrame) -> DataFrame:
    """Build one category per version and vehicle code. Vehicles without a code share the version's key."""
    return aggregate(
        set_vehicle_type,
        [f"{CATEGORY_KEY} AS operator_id", "str_veh_type AS shortname"],
        "min(veh_type_text) AS name",
    )


def build_vehicle_types(set_vehicle_type: DataFrame) -> DataFrame:
    """Build one row per version and vehicle type, inferring the transport ``mode`` from its description."""
    return first_per_key(
        set_vehicle_type,
        VEHICLE_TYPE,
        "str_veh_type NULLS LAST, veh_type_text NULLS LAST",
    ).selectExpr(
        *VEHICLE_TYPE,
        "veh_type_text",
        "str_veh_type",
        f"{vehicle_mode('veh_type_text')} AS mode",
    )


def build_lines(
    rec_lin_ber: DataFrame, rec_trip: DataFrame, set_vehicle_type: DataFrame
) -> DataFrame:
    """Build one row per line, using the alphabetically last mode among its trips' vehicles (bus by default)."""
    default_mode = literal(DEFAULT_MODE)
    line_vehicle_types = lookup_join(
        distinct(rec_trip, *LINE, "veh_type_nr"),
        build_vehicle_types(set_vehicle_type),
        VEHICLE_TYPE,
        "left",
    )
    modes = aggregate(
        line_vehicle_types, LINE, f"max(coalesce(mode, {default_mode})) AS mode"
    )
    lines = first_per_key(rec_lin_ber, LINE, "branch_nr, line_name NULLS LAST")
    return lines.join(modes, list(LINE), "left").selectExpr(
        f"{LINE_KEY} AS operator_id",
        "CAST(line_nr AS STRING) AS privatecode",
        "branch_nr",
        f"{OPERATOR_KEY} AS operatorref",
        "coalesce(line_name, '') AS publiccode",
        "CAST(NULL AS STRING) AS name",
        f"coalesce(mode, {default_mode}) AS transportmode",
        "false AS monitored",
    )
