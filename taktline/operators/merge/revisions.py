"""Versioning for all master data: reuse a stored row if it is unchanged, otherwise append a revision.

Incoming rows reference each other by natural key. Tables with nullable or duplicate keys are referenced by
a ``link`` column instead, which increases with each revision.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from taktline.functions.literals import first_matching_label
from taktline.operators.merge.ids import with_new_ids
from taktline.operators.relational import aggregate, first_per_key
from taktline.operators.skew import lookup_join

LINK_COLUMN = "link"


def match_revisions(
    incoming: DataFrame,
    stored: DataFrame,
    compare_exprs: Sequence[str],
    max_id: int,
    key: str = "operator_id",
) -> DataFrame:
    """Assign each incoming row the id of a matching stored revision, or a new id.

    Rows are matched by null-safe equality on ``key`` and ``compare_exprs``. Adds ``reused_id``, the id of the
    latest match or null, and ``id``, the reused or newly generated id. Incoming rows must be distinct unless
    they have a ``link`` column, in which case the duplicate with the highest link is stored and the others
    reuse its id.
    """
    fields = ", ".join(
        f"{expr} AS field_{index}" for index, expr in enumerate([key, *compare_exprs])
    )
    content_expr = f"struct({fields}) AS _content"
    latest_ids = aggregate(stored, [content_expr], "max(id) AS reused_id")
    candidates = incoming.selectExpr("*", content_expr)
    if LINK_COLUMN not in incoming.columns:
        matched = candidates.join(latest_ids, "_content", "left")
        return with_new_ids(matched, "_content", max_id, "reused_id").drop("_content")
    deduplicated = first_per_key(
        candidates.select("_content", key, LINK_COLUMN),
        ["_content"],
        f"{LINK_COLUMN} DESC",
    )
    with_ids = with_new_ids(
        deduplicated.join(latest_ids, "_content", "left"),
        LINK_COLUMN,
        max_id,
        "reused_id",
        neighbourhood=key,
    )
    id_lookup = with_ids.selectExpr(
        "_content", "id", "reused_id AS _stored", f"{LINK_COLUMN} AS _last"
    )
    reused_id_expr = f"if({LINK_COLUMN} = _last, _stored, id) AS reused_id"
    return lookup_join(candidates, id_lookup, ["_content"]).selectExpr(
        "* EXCEPT (_content, _stored, _last)", reused_id_expr
    )


def get_link_column(incoming: DataFrame) -> str:
    """Return the name of the column that other incoming rows use to reference this table."""
    return LINK_COLUMN if LINK_COLUMN in incoming.columns else "operator_id"


def classify_matches(matched: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the merge ``action`` (reused, revised or inserted) and each key's post-merge ``revisions`` count."""
    revision_counts = aggregate(stored, ["operator_id"], "count(*) AS _stored")
    action_expr = first_matching_label(
        {"reused": "reused_id IS NOT NULL", "revised": "_stored > 0"},
        otherwise="'inserted'",
    )
    return matched.join(revision_counts, "operator_id", "left").selectExpr(
        "* EXCEPT (_stored)",
        f"{action_expr} AS action",
        "coalesce(_stored, 0) + if(reused_id IS NULL, 1, 0) AS revisions",
    )


def get_rows_to_insert(matched: DataFrame) -> DataFrame:
    """Return the rows that do not reuse an id and must be appended."""
    return matched.filter("reused_id IS NULL")


def resolve_foreign_key(
    df: DataFrame, column: str, target: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Replace the natural key in ``column`` with the target's id, or null if there is no match.

    The natural key is kept as ``<column>_key``. ``extra_exprs`` are additional expressions to select from the target.
    """
    join_key = f"{column}_key"
    id_lookup = target.selectExpr(
        f"{get_link_column(target)} AS {join_key}", f"id AS {column}", *extra_exprs
    )
    return lookup_join(
        df.withColumnRenamed(column, join_key), id_lookup, [join_key], "left"
    )


def find_unresolved_references(
    resolved: DataFrame, entity: str, columns: Sequence[str], key: str = "operator_id"
) -> DataFrame:
    """Return the non-null references in ``columns`` for which ``resolve_foreign_key`` found no id."""
    stack_args = ", ".join(
        f"'{column}', if({column} IS NULL, string({column}_key), NULL)"
        for column in columns
    )
    return resolved.selectExpr(
        f"'{entity}' AS entity",
        f"string({key}) AS natural_key",
        f"stack({len(columns)}, {stack_args}) AS (column_name, missing_key)",
    ).filter("missing_key IS NOT NULL")
