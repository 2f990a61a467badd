"""Resolve trip-to-trip transfers. Each journey stores them as delivered, in an array that uses natural keys."""

from pyspark.sql import DataFrame

from taktline.operators import views
from taktline.operators.relational import aggregate
from taktline.operators.skew import lookup_join
from taktline.tables import Tables

TRANSFER_KEY_COLUMNS = ("journeyref", "pointref", "onwardjourneyref", "onwardpointref")
NATURAL_KEY_BY_REFERENCE = {
    "pointref": "stop_key",
    "onwardpointref": "onward_stop_key",
    "onwardjourneyref": "onward_journey_key",
}
IS_RESOLVED = "pointref IS NOT NULL AND onwardjourneyref IS NOT NULL AND onwardpointref IS NOT NULL"
TRANSFER_COUNT_EXPR = "CAST(coalesce(array_size(transfers), 0) AS BIGINT)"


def explode_transfers(journeys: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per transfer entry, with its ``journeyref`` and 1-based ``entry_no``."""
    exploded = journeys.selectExpr(
        "id AS journeyref", *extra_exprs, "posexplode(transfers) AS (place, entry)"
    )
    return exploded.selectExpr(
        "* EXCEPT (place, entry)", "place + 1 AS entry_no", "entry.*"
    )


def resolve_entries(warehouse: Tables) -> DataFrame:
    """Resolve each transfer entry's stop and journey keys to their latest ids, or null if there is no match."""
    entries = explode_transfers(warehouse["journey"])
    stops = views.stop_points(warehouse)
    for (ref_column, key_column), revisions in zip(
        NATURAL_KEY_BY_REFERENCE.items(), (stops, stops, warehouse["journey"])
    ):
        entries = lookup_join(
            entries,
            views.get_latest_ids(revisions, key_column, ref_column),
            [key_column],
            "left",
        )
    return entries


def find_unresolved_entries(resolved_entries: DataFrame) -> DataFrame:
    """Return null or unmatched transfer keys, using the schema of ``revisions.find_unresolved_references``."""
    stack_args = ", ".join(
        f"'{ref_column}', {ref_column}, {key_column}"
        for ref_column, key_column in NATURAL_KEY_BY_REFERENCE.items()
    )
    return (
        resolved_entries.selectExpr(
            "'journeytransfer' AS entity",
            "concat_ws(':', journeyref, entry_no) AS natural_key",
            f"stack({len(NATURAL_KEY_BY_REFERENCE)}, {stack_args}) AS (column_name, id, missing_key)",
        )
        .filter("id IS NULL")
        .drop("id")
    )


def deduplicate_transfers(resolved_entries: DataFrame) -> DataFrame:
    """Return one row per fully resolved transfer, keeping the transfer type of its first entry."""
    return aggregate(
        resolved_entries.filter(IS_RESOLVED),
        TRANSFER_KEY_COLUMNS,
        "min_by(transfer_type, entry_no) AS transfer_type",
    )


def remove_transfer_entries(journeys: DataFrame, entries: DataFrame) -> DataFrame:
    """Remove ``entries``, as returned by ``explode_transfers``, from each journey's ``transfers`` array."""
    entries_to_remove = aggregate(
        entries, ["journeyref AS id"], "collect_set(entry_no) AS _gone"
    )
    remaining_expr = "filter(transfers, (entry, place) -> array_contains(_gone, place + 1) IS NOT TRUE)"
    select_exprs = (
        f"{remaining_expr} AS transfers" if name == "transfers" else name
        for name in journeys.columns
    )
    return journeys.join(entries_to_remove, "id", "left").selectExpr(*select_exprs)


def filter_transfers_by_journeys(
    transfers: DataFrame, journeys: DataFrame
) -> DataFrame:
    """Keep resolved transfers whose source and onward journeys are both in ``journeys``."""
    for ref_column in ("journeyref", "onwardjourneyref"):
        transfers = lookup_join(
            transfers,
            journeys.selectExpr(f"id AS {ref_column}"),
            [ref_column],
            "left_semi",
        )
    return transfers
