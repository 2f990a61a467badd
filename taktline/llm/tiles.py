"""Pairwise comparison within hash buckets, without loading a large bucket into one task or materializing its pairs.

Each member has a ``bucket``, a ``node`` and a ``family``. Nodes in the same family are already known to be connected,
so they need not be compared. A normal bucket is one *tile*. An oversized bucket is split into shards, and each pair
of shards forms a tile, unless both contain only the bucket's largest family. The cost of a huge group of near
duplicates is therefore linear in its size, and no comparison that could affect the result is skipped.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taktline.operators.relational import aggregate
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import materialize

TILE_COLUMNS = ("bucket", "low_shard", "high_shard")
CHUNK_ROWS = 2048

TileComparator = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def find_oversized_buckets(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return the buckets with more than ``tile_rows`` members, each with its number of ``shards``."""
    shard_counts = aggregate(
        members, ["bucket"], f"CAST(ceil(count(*) / {tile_rows}) AS INT) AS shards"
    )
    return materialize(shard_counts.filter("shards > 1").hint("rebalance"))


def assign_single_shard_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Assign each shard to its own tile. This covers all pairs in normal buckets but only some in oversized ones."""
    return (
        lookup_join(members, oversized, ["bucket"], "left")
        .selectExpr(
            "* EXCEPT (shards)",
            "pmod(hash(node, bucket), coalesce(shards, 1)) AS shard",
        )
        .selectExpr("*", "shard AS low_shard", "shard AS high_shard")
    )


def covering_tiles(
    members: DataFrame, oversized: DataFrame, tile_rows: int
) -> DataFrame:
    """Replicate members across tiles so that any two in the same bucket but different families share a tile."""
    families = aggregate(
        lookup_join(members, oversized, ["bucket"], "left_semi"),
        ["bucket", "family"],
        "count(*) AS size",
    )
    layouts = aggregate(
        families,
        ["bucket"],
        "max((size, family)).family AS largest",
        f"CAST(ceil(max(size) / {tile_rows}) AS INT) AS pure",
        f"CAST(ceil((sum(size) - max(size)) / {tile_rows}) AS INT) AS mixed",
    )
    shard_expr = "if(family = largest, mixed + pmod(hash(node), pure), pmod(hash(node), coalesce(mixed, 1)))"
    fanout_expr = "if(family = largest, mixed, coalesce(mixed + pure, 1))"
    return (
        lookup_join(members, materialize(layouts.hint("rebalance")), ["bucket"], "left")
        .filter("mixed IS DISTINCT FROM 0")
        .selectExpr(
            *members.columns,
            f"{shard_expr} AS shard",
            f"explode(sequence(0, {fanout_expr} - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(shard, other) AS low_shard",
            "greatest(shard, other) AS high_shard",
        )
    )


def compare_tiles(
    tiles: DataFrame,
    compare: TileComparator,
    schema: str,
    keys: Sequence[str] = TILE_COLUMNS,
) -> DataFrame:
    """Call ``compare`` with each chunk of complete tiles and its tile boundaries. ``keys`` identify a tile."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_tile(batches, keys):
            yield compare(chunk, _tile_bounds(chunk, keys))

    return (
        tiles.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare_partition, schema)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``(left, right)`` pair in place, so every entry of ``roots`` is its set's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        tile_starts = _tile_bounds(pending, keys)[:-1]
        split_points = tile_starts[
            np.unique(tile_starts // CHUNK_ROWS, return_index=True)[1]
        ]
        for start, end in zip(split_points, split_points[1:]):
            yield pending[start:end]
        pending = pending[split_points[-1] :]
    if pending is not None:
        yield pending


def _tile_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in keys], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])
