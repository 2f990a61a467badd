"""Build service calendars for delivered trips."""

from pyspark.sql import DataFrame

from taktline.functions.dates import is_hex_mask, mask_to_bitmap
from taktline.functions.keys import CONDITION_KEY, VERSION, VERSION_KEY
from taktline.functions.literals import first_matching_label
from taktline.operators.codecs import expand_calendars
from taktline.operators.relational import aggregate, distinct
from taktline.operators.skew import lookup_join
from taktline.tables import Tables

DAY_ATTRIBUTE = (*VERSION, "day_attribute_nr")
DAY_TYPE = (*VERSION, "day_type_nr")
RESTRICTION = (*VERSION, "restriction")

_MASK_PROBLEM_EXPR = first_matching_label(
    {
        "no_mask": "coalesce(restriction_days, '') = ''",
        "not_hexadecimal": f"NOT {is_hex_mask('restriction_days')}",
        "no_start_date": "date_from IS NULL",
    }
)


def find_invalid_masks(service_restriction: DataFrame) -> DataFrame:
    """Return restriction rows whose mask cannot be decoded, with the reason in ``problem``."""
    return service_restriction.selectExpr(
        "*", f"{_MASK_PROBLEM_EXPR} AS problem"
    ).filter("problem IS NOT NULL")


def decode_restriction_days(service_restriction: DataFrame) -> DataFrame:
    """Decode each restriction's masks into a set of ``marked`` dates, where bit i is ``date_from`` plus i days."""
    valid_masks = service_restriction.filter(f"{_MASK_PROBLEM_EXPR} IS NULL")
    bitmaps = valid_masks.selectExpr(
        *RESTRICTION, "date_from", f"{mask_to_bitmap('restriction_days')} AS bitmap"
    )
    return aggregate(
        expand_calendars(bitmaps, start="date_from"),
        RESTRICTION,
        "collect_set(day) AS marked",
    )


def build_calendars(staging: Tables) -> DataFrame:
    """Build a calendar of sorted ``days`` for each combination of day attribute and restriction used by trips.

    A trip runs on the company calendar dates whose day type belongs to its attribute, excluding dates
    marked by its restriction. Combinations with no days are dropped. Trips are deduplicated to distinct
    combinations first, and the size of each date set is bounded by the timetable period.
    """
    attribute_types = lookup_join(
        distinct(staging["day_type_2_day_attribute"], *DAY_ATTRIBUTE, "day_type_nr"),
        distinct(staging["set_day_attribute"], *DAY_ATTRIBUTE),
        DAY_ATTRIBUTE,
    )
    type_days = aggregate(
        staging["calendar_of_the_company"], DAY_TYPE, "collect_set(day) AS days"
    )
    exploded_days = lookup_join(attribute_types, type_days, DAY_TYPE).selectExpr(
        *DAY_ATTRIBUTE, "explode(days) AS day"
    )
    attribute_days = aggregate(
        exploded_days, DAY_ATTRIBUTE, "sort_array(collect_set(day)) AS offered"
    )

    trip_calendars = lookup_join(
        distinct(staging["rec_trip"], *DAY_ATTRIBUTE, "restriction"),
        attribute_days,
        DAY_ATTRIBUTE,
    )
    with_restrictions = lookup_join(
        trip_calendars,
        decode_restriction_days(staging["service_restriction"]),
        RESTRICTION,
        "left",
    )
    return (
        with_restrictions.selectExpr(
            "*", "coalesce(array_except(offered, marked), offered) AS days"
        )
        .filter("size(days) > 0")
        .selectExpr(
            f"{CONDITION_KEY} AS operator_id",
            "datasource",
            "datasource AS unitcode",
            f"{VERSION_KEY} AS versionref",
            "array_min(days) AS fromdate",
            "array_max(days) AS todate",
            "days",
        )
    )
