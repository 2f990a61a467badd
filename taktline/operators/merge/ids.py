"""Generate surrogate ids for new rows without a central counter."""

from collections import defaultdict

from pyspark.sql import DataFrame

from taktline.operators.relational import aggregate, union_all
from taktline.tables import Tables

NUM_ID_BUCKETS = 65536

# Foreign key columns that reference each entity's ``id``.
REFERENCING_COLUMNS = {
    "availabilitycondition": ["journey.availabilityconditionref"],
    "journeypattern": [
        "journey.journeypatternref",
        "pointinjourneypattern.journeypatternref",
    ],
    "timedemandgroup": [
        "journey.timedemandgroupref",
        "pointintimedemandgroup.timedemandgroupref",
    ],
    "stopplace": [
        "stopplace.stoparearef",
        "pointinjourneypattern.pointref",
        "pointinjourneypattern.onwardpointref",
    ],
    "line_route": ["journeypattern.routeref"],
    "line": ["line_route.lineref"],
    "operator": ["line_route.operatorref"],
    "destinationdisplay": [
        "journeypattern.destinationdisplayref",
        "pointinjourneypattern.destinationdisplayref",
    ],
    "administrativezone": ["pointinjourneypattern.administrativezoneref"],
    "journey": [
        "journeytransfers.journeyref",
        "journeytransfers.onwardjourneyref",
        "noticeassignment.journeyref",
    ],
}


def get_max_ids(warehouse: Tables, *entities: str) -> dict[str, int]:
    """Return the maximum id in use for each entity, with a lower bound of 0.

    Foreign key values count as in use. Otherwise a dangling reference in an existing row could
    resolve to a newly inserted row.
    """
    max_exprs_by_table = defaultdict(list)
    for entity in entities:
        for qualified_column in [f"{entity}.id", *REFERENCING_COLUMNS.get(entity, [])]:
            table, column = qualified_column.split(".")
            if table in warehouse:
                max_exprs_by_table[table].append(
                    f"struct('{entity}' AS entity, max({column}) AS id)"
                )
    max_ids = dict.fromkeys(entities, 0)
    if max_exprs_by_table:
        table_max_ids = (
            aggregate(warehouse[table], [], f"array({', '.join(max_exprs)}) AS found")
            for table, max_exprs in max_exprs_by_table.items()
        )
        for entity, max_id in (
            union_all(table_max_ids).selectExpr("inline(found)").collect()
        ):
            max_ids[entity] = max(max_ids[entity], max_id or 0)
    return max_ids


def with_new_ids(
    df: DataFrame,
    key: str,
    max_id: int,
    existing: str = "NULL",
    neighbourhood: str | None = None,
) -> DataFrame:
    """Add an ``id`` column, using ``existing`` where it is non-null and a unique id above ``max_id`` otherwise.

    Rows are hash-bucketed by ``key``, which must uniquely identify a row. Each bucket assigns ids in key order
    with a stride of 65,536, so tasks need no coordination and retries are deterministic.
    If the ``neighbourhood`` expression is given, rows are bucketed by it instead, which co-locates equal values.
    """
    bucket_offset_expr = f"row_number() OVER (PARTITION BY _bucket ORDER BY {existing} IS NOT NULL, {key}) - 1L"
    return df.selectExpr(
        "*", f"pmod(xxhash64({neighbourhood or key}), {NUM_ID_BUCKETS}) AS _bucket"
    ).selectExpr(
        "* EXCEPT (_bucket)",
        f"coalesce({existing}, {max_id + 1} + ({bucket_offset_expr}) * {NUM_ID_BUCKETS} + _bucket) AS id",
    )
