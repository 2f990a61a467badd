"""Vehicle blocks: consecutive journeys operated by the same vehicle, allowing in-seat transfers."""

from pyspark.sql import DataFrame

from taktline.config import FeedConfig
from taktline.functions.literals import any_of, literal, starts_with
from taktline.operators import views
from taktline.operators.relational import aggregate, over_clause
from taktline.operators.skew import lookup_join, running_total
from taktline.tables import Tables

BLOCK_KEY_COLUMNS = ("blockref",)


def check_block_overlaps(warehouse: Tables) -> DataFrame:
    """Count the journeys in each block that overlap the next departure, across all calendars.

    Journeys with the same departure time are not compared with each other or with their predecessor. They
    are aggregated first, so each window partition has at most one row per second regardless of block size.
    """
    journeys = lookup_join(
        _get_block_journeys(warehouse),
        views.profile_durations(warehouse),
        views.PROFILE_KEY_COLUMNS,
        "left",
    )
    departures = aggregate(
        journeys,
        [*BLOCK_KEY_COLUMNS, "if(duration IS NULL, NULL, departuretime) AS departure"],
        "count(*) AS journeys",
        "max(departuretime + duration) AS arrival",
    )
    next_departure_expr = f"lead(if(journeys = 1, departure, NULL)) {over_clause(BLOCK_KEY_COLUMNS, 'departure')}"
    flagged_departures = departures.selectExpr(
        "*", f"arrival > {next_departure_expr} AS conflict"
    )
    totals = aggregate(
        flagged_departures,
        BLOCK_KEY_COLUMNS,
        "sum(journeys) AS journeys",
        "count_if(conflict) AS conflicts",
    )
    return totals.selectExpr("*", "conflicts = 0 AS coherent")


def block_ids(warehouse: Tables, config: FeedConfig) -> DataFrame:
    """Return every journey in a block with its ``block_id``, which is null if the trips cannot be linked."""
    block_journeys = with_block_ids(_get_block_journeys(warehouse), warehouse, config)
    return block_journeys.selectExpr("id AS trip_id", "blockref", "block_id")


def with_block_ids(
    journeys: DataFrame, warehouse: Tables, config: FeedConfig
) -> DataFrame:
    """Add ``block_id`` to a subset of the warehouse's service journeys, or null if the trips cannot be linked.

    Linking requires an allow-listed block with no overlaps and multiple journeys on the journey's
    calendar. The ID is the running total of journeys over all blocks, ordered by ``blockref``.
    """
    joined = lookup_join(
        journeys,
        get_linkable_blocks(warehouse),
        [*BLOCK_KEY_COLUMNS, *views.CONDITION_KEY_COLUMNS],
        "left",
    )
    return joined.selectExpr("* EXCEPT (block_number)", allowed_block_id_expr(config))


def get_linkable_blocks(warehouse: Tables) -> DataFrame:
    """Return the ``block_number`` of each block without overlaps, per calendar on which it has multiple journeys."""
    valid_blocks = running_total(
        check_block_overlaps(warehouse),
        [],
        BLOCK_KEY_COLUMNS,
        "journeys",
        "block_number",
    ).filter("coherent")
    key_columns = [*BLOCK_KEY_COLUMNS, *views.CONDITION_KEY_COLUMNS]
    multi_journey_blocks = aggregate(
        _get_block_journeys(warehouse), key_columns, "count(*) AS together"
    ).filter("together > 1")
    return lookup_join(
        multi_journey_blocks, valid_blocks, BLOCK_KEY_COLUMNS
    ).selectExpr(*key_columns, "block_number")


def allowed_block_id_expr(config: FeedConfig) -> str:
    """Return the SQL expression for ``block_id``: the ``block_number`` for allow-listed journeys, otherwise null."""
    pattern_conditions = (
        f"privatecode LIKE {literal(pattern)}"
        for pattern in config.block_journey_patterns
    )
    is_allowed = any_of(
        [starts_with("blockref", f"{config.home_prefix}:"), *pattern_conditions]
    )
    return f"if({is_allowed}, block_number, NULL) AS block_id"


def _get_block_journeys(warehouse: Tables) -> DataFrame:
    return views.service_journeys(warehouse).filter("blockref IS NOT NULL")
