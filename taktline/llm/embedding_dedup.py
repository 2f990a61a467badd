"""Near-duplicate detection for embeddings: E8 lattice LSH generates candidates and cosine similarity verifies them.

In each hash table a vector has one home cell, where it is ``resident``, and probes the nearest other cells. Only sign
sketches are shuffled at first; full vectors are then sent to the cells where their sketch has a candidate match. A pair
can collide several times but only its first collision counts, so tasks emit link counts and a spanning forest instead
of pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, size, xxhash64

from taktline.llm.frames import as_lists
from taktline.llm.lattice import LatticeHash
from taktline.llm.sketches import WORDS, SignSketch
from taktline.llm.tiles import (
    compare_tiles,
    covering_tiles,
    find_oversized_buckets,
    union_sets,
)
from taktline.operators.graph.components import label_components
from taktline.operators.relational import aggregate
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import keeps_only_result, materialize

DECODE_BATCH_SIZE = 16_384
SKETCHES_PER_TILE_ROW = 16
# Fraction of the false-negative budget that the sketch filter may add on top of the lattice's misses.
SKETCH_MISS_RATE = 0.01

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# 128-bit hash of label and vector, used as the join key to attach results to rows without reshuffling the vectors.
_DIGEST_EXPR = (
    "(xxhash64(label, embedding) AS high, xxhash64(embedding, label) AS low) AS digest"
)
_MEMBER_SCHEMA = "bucket BIGINT, node BIGINT, hash_table INT, resident BOOLEAN"


@keeps_only_result
def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (lowest id in the connected component) and ``kept`` (whether the row has that id). Similarity is verified in double
    precision, so there are no false positives. A pair exactly at the threshold is found with probability of about
    ``recall`` at any table size. Closer pairs are more likely to be found, and identical vectors always are.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths never link. Duplicate rows link to each other. A null id becomes the component id only
    if the component has no other id. Empty input gives an empty result. Other columns are not read.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    rows = vectors.selectExpr(
        "vec_id", "label", "embedding", f"({_IS_COMPARABLE}) IS TRUE AS comparable"
    )
    valid_rows = rows.filter("comparable")
    points = aggregate(
        valid_rows,
        ["label", "embedding"],
        "count(*) AS copies",
        "min(vec_id) AS first_id",
    )
    points = materialize(
        points.selectExpr("*", _DIGEST_EXPR, "monotonically_increasing_id() AS node")
    )
    max_label_size = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    lattice = LatticeHash.sized_for(max_label_size, threshold, recall, seed)
    sketch = SignSketch.sized_for(threshold, SKETCH_MISS_RATE * (1 - recall), seed)

    members = _find_candidate_members(
        points, lattice, sketch, SKETCHES_PER_TILE_ROW * tile_rows
    )
    oversized = find_oversized_buckets(members, tile_rows)
    nodes = materialize(
        _assign_pivot_families(points, members, oversized, threshold).drop(
            "label", "embedding"
        )
    )
    tiles = covering_tiles(
        members.join(nodes.select("node", "family"), "node"), oversized, tile_rows
    )
    link_counts = compare_tiles(
        tiles.join(points.select("node", "copies", "embedding"), "node"),
        partial(_count_links, lattice, threshold),
        "node BIGINT, root BIGINT, links BIGINT",
    )
    link_counts = materialize(link_counts)

    edges = link_counts.selectExpr("node AS a", "root AS b").union(
        nodes.select("node", "family")
    )
    labelled_nodes = nodes.join(label_components(nodes.select("node"), edges), "node")
    component_ids = aggregate(
        labelled_nodes, ["component"], "min(first_id) AS component_id"
    )
    family_links = aggregate(nodes, ["family"], "sum(copies) - 1 AS relatives")
    node_results = (
        lookup_join(
            lookup_join(labelled_nodes, component_ids, ["component"]),
            family_links,
            ["family"],
        )
        .join(aggregate(link_counts, ["node"], "sum(links) AS links"), "node", "left")
        .selectExpr(
            "digest", "relatives + coalesce(links, 0) AS n_links", "component_id"
        )
    )
    valid_results = lookup_join(
        valid_rows.selectExpr("vec_id", _DIGEST_EXPR), node_results, ["digest"]
    ).drop("digest")
    invalid_results = rows.filter("NOT comparable").selectExpr("vec_id", "0L", "vec_id")
    return valid_results.union(invalid_results).selectExpr(
        "*", "vec_id <=> component_id AS kept"
    )


@keeps_only_result
def _find_candidate_members(
    points: DataFrame, lattice: LatticeHash, sketch: SignSketch, max_rows: int
) -> DataFrame:
    """Return one row per node and home or probed cell, except where the sketches rule out any link in that cell.

    Cells with more than ``max_rows`` members are too large to filter in one task, so all their members are kept.
    """
    hashed = materialize(_hash_embeddings(points, lattice, sketch))
    table_expr = f"CAST(slot DIV {lattice.probes} AS INT)"
    members = hashed.selectExpr("*", "posexplode(cells) AS (slot, cell)").selectExpr(
        f"xxhash64(space, {table_expr}, cell) AS bucket",
        "node",
        f"{table_expr} AS hash_table",
        f"slot % {lattice.probes} = 0 AS resident",
        *(f"sketch[{word}] AS sketch_{word}" for word in range(WORDS)),
    )
    oversized = find_oversized_buckets(members, max_rows)
    filterable = lookup_join(members, oversized, ["bucket"], "left_anti")
    filtered = compare_tiles(
        filterable,
        partial(_filter_members_by_sketch, sketch),
        _MEMBER_SCHEMA,
        keys=["bucket"],
    )
    return filtered.union(
        lookup_join(members, oversized, ["bucket"], "left_semi").select(
            *filtered.columns
        )
    )


def _hash_embeddings(
    points: DataFrame, lattice: LatticeHash, sketch: SignSketch
) -> DataFrame:
    """Compute each node's ``cells``, ``sketch`` and ``space``, a blocking key of its label and vector length."""

    def hash_batch(embeddings: pa.Array) -> pa.Array:
        sketches = np.zeros((len(embeddings), WORDS), np.int64)
        for rows in _batch_rows_by_length(embeddings, DECODE_BATCH_SIZE // WORDS):
            sketches[rows] = sketch.of(_normalize_embeddings(embeddings.take(rows)))
        cells = _assign_cells(lattice, embeddings).reshape(len(embeddings), -1)
        return pa.StructArray.from_arrays(
            [as_lists(cells), as_lists(sketches)], ["cells", "sketch"]
        )

    hashes = arrow_udf(hash_batch, "STRUCT<cells ARRAY<BIGINT>, sketch ARRAY<BIGINT>>")(
        "embedding"
    )
    return points.select(
        "node",
        xxhash64("label", size("embedding")).alias("space"),
        inline(array(hashes)),
    )


def _filter_members_by_sketch(
    sketch: SignSketch, members: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Keep the members whose sketch has a candidate match in the same cell."""
    sketches = np.column_stack(
        [members[f"sketch_{word}"].to_numpy() for word in range(WORDS)]
    )
    is_resident = members["resident"].to_numpy(zero_copy_only=False)
    mask = np.zeros(len(is_resident), bool)
    for start, end in _iter_comparable_tiles(is_resident, bounds):
        mask[start:end] = sketch.has_partner(
            sketches[start:end], np.flatnonzero(is_resident[start:end])
        )
    return members.select(["bucket", "node", "hash_table", "resident"]).filter(mask)


def _iter_comparable_tiles(
    is_resident: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Iterate over the start and end offsets of tiles that contain a resident and at least one other member."""
    tiles = np.flatnonzero(
        np.logical_or.reduceat(is_resident, bounds[:-1]) & (np.diff(bounds) > 1)
    )
    return zip(bounds[tiles], bounds[tiles + 1])


def _assign_pivot_families(
    points: DataFrame, members: DataFrame, oversized: DataFrame, threshold: float
) -> DataFrame:
    """Assign the same ``family`` to nodes within half the threshold angle of an oversized cell's pivot.

    By the triangle inequality, all nodes in a family link to each other. Every other node is its own family.
    """
    residents = lookup_join(
        members.filter("resident"), oversized, ["bucket"], "left_semi"
    ).join(points, "node")
    pivots = aggregate(
        residents,
        ["bucket"],
        "min((xxhash64(embedding) AS rank, node, embedding)) AS pivot",
    )

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"

    norm_product = f"sqrt({dot('embedding', 'embedding')} * {dot('pivot.embedding', 'pivot.embedding')})"
    cosine = (
        f"nanvl(try_divide({dot('embedding', 'pivot.embedding')}, {norm_product}), 0D)"
    )
    near_pivot = lookup_join(residents, pivots, ["bucket"]).filter(
        f"node = pivot.node OR {cosine} >= {math.sqrt((1 + threshold) / 2) + 1e-9}D"
    )
    families = aggregate(
        near_pivot,
        ["node"],
        "min((pivot.rank AS rank, pivot.node AS node)).node AS family",
    )
    return points.join(families, "node", "left").withColumn(
        "family", coalesce("family", "node")
    )


def _count_links(
    lattice: LatticeHash, threshold: float, members: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's link count and union-find root, using only pairs that first collide in these tiles."""
    query, target = _find_verified_pairs(threshold, members, bounds)
    node_ids, copies, table_ids = (
        members[name].to_numpy() for name in ("node", "copies", "hash_table")
    )
    nodes, first_rows, node_index = np.unique(
        node_ids, return_index=True, return_inverse=True
    )
    pair_table = table_ids[target]
    query = node_index[query]
    target = node_index[target]

    paired_nodes = np.flatnonzero(np.bincount(np.concatenate([query, target])))
    cells = np.zeros((len(nodes), lattice.tables, lattice.probes), np.int64)
    cells[paired_nodes] = _assign_cells(
        lattice, members["embedding"].take(first_rows[paired_nodes])
    )
    for table in range(lattice.tables):
        forward_hit = (cells[query, table] == cells[target, table, :1]).any(axis=1)
        reverse_hit = (cells[target, table] == cells[query, table, :1]).any(axis=1)
        # If a pair collides in both directions within one table, keep the probe from the lower node.
        seen = (table < pair_table) & (forward_hit | reverse_hit) | (
            table == pair_table
        ) & (target < query) & reverse_hit
        pair_table = pair_table[~seen]
        query = query[~seen]
        target = target[~seen]

    weights = copies[first_rows]
    links = np.bincount(query, weights[target], len(nodes)) + np.bincount(
        target, weights[query], len(nodes)
    )
    roots = np.arange(len(nodes))
    union_sets(roots, query, target)
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": links.astype(np.int64)}
    ).filter(links > 0)


def _find_verified_pairs(
    threshold: float, members: pa.RecordBatch, bounds: np.ndarray
) -> np.ndarray:
    """Return the row indices of each tile's (member, resident) pairs that meet the threshold and differ in family."""
    is_resident = members["resident"].to_numpy(zero_copy_only=False)
    family = members["family"].to_numpy()
    shard = members["shard"].to_numpy()
    is_single_shard = (
        members["low_shard"].to_numpy() == members["high_shard"].to_numpy()
    )
    pairs = [np.zeros((2, 0), int)]
    for start, end in _iter_comparable_tiles(is_resident, bounds):
        unit_vectors = _normalize_embeddings(members["embedding"][start:end])
        resident_rows = np.flatnonzero(is_resident[start:end])
        query, target = np.nonzero(
            unit_vectors @ unit_vectors[resident_rows].T >= threshold
        )
        query = start + query
        target = start + resident_rows[target]
        mask = (family[query] != family[target]) & (
            is_single_shard[start] | (shard[query] != shard[target])
        )
        pairs.append(np.stack([query[mask], target[mask]]))
    return np.hstack(pairs)


def _assign_cells(lattice: LatticeHash, embeddings: pa.ListArray) -> np.ndarray:
    cells = np.zeros((len(embeddings), lattice.tables, lattice.probes), np.int64)
    for rows in _batch_rows_by_length(
        embeddings, max(DECODE_BATCH_SIZE // (lattice.tables * lattice.blocks), 1)
    ):
        cells[rows] = lattice.cells(_normalize_embeddings(embeddings.take(rows)))
    return cells


def _batch_rows_by_length(
    embeddings: pa.ListArray, batch_size: int
) -> Iterator[np.ndarray]:
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield from np.split(rows, range(batch_size, len(rows), batch_size))


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
