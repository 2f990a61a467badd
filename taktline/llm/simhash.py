"""Near-duplicate document detection with SimHash, using the pigeonring principle to prune candidates.

Arrange a fingerprint's ``m`` segments in a ring. If two fingerprints differ in at most ``d`` bits, there is a start
segment from which every chain of ``l`` consecutive segments has at most ``l * d / m`` differing bits (Qin and
Xiao, "Pigeonring", 2018). This is used twice: the index has one key for each possible prefix of such a chain, and
fingerprints that share a key must pass the chain thresholds before their full Hamming distance is computed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from taktline.llm.frames import (
    filter_documents_by_keys,
    make_text_udf,
    text_hash,
    unique_column_name,
)
from taktline.llm.tiles import (
    compare_tiles,
    covering_tiles,
    find_oversized_buckets,
    assign_single_shard_tiles,
    union_sets,
)
from taktline.llm.words import NON_SPACE, TokenizedTexts, concat_ranges
from taktline.operators.graph.components import label_components
from taktline.operators.relational import aggregate, distinct
from taktline.operators.skew import lookup_join
from taktline.sources.scratch import keeps_only_result, materialize

BITS = 64
HASH_SEED = 42
TYPICAL_BUCKET_ROWS = 64


@dataclass(frozen=True)
class Ring:
    """Pigeonring segment layout in which matching fingerprints agree on at least ``key_segments`` segments."""

    max_distance: int
    key_segments: int

    @classmethod
    def sized_for(cls, num_fingerprints: int, max_distance: int) -> "Ring":
        """Return the ring with the fewest keys that keeps buckets small. The choice affects cost, never results."""
        for key_segments in range(1, BITS - max_distance + 1):
            if num_fingerprints <= TYPICAL_BUCKET_ROWS * 2 ** (
                BITS * key_segments / (max_distance + key_segments)
            ):
                break
        return cls(max_distance, key_segments)

    @property
    def segments(self) -> int:
        return self.max_distance + self.key_segments

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | tuple[int, ...]) -> int:
        """Return the bitmask of the segments at the given offsets from ``start``."""
        indices = [(start + offset) % self.segments for offset in offsets]
        boundaries = [
            2 ** (BITS * i // self.segments) for i in range(self.segments + 1)
        ]
        return sum(boundaries[i + 1] - boundaries[i] for i in indices)

    def keys(self) -> list[tuple[int, int]]:
        """Return every possible ``(start, mask)`` for the first ``key_segments`` equal segments of a viable chain."""
        patterns = [
            offsets
            for offsets in combinations(range(self.segments), self.key_segments)
            if all(
                offset - equal_before <= self.budget(offset)
                for equal_before, offset in enumerate(offsets)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in patterns
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return the per-start masks and the distance threshold for each chain length from 2 to ``segments - 1``."""
        starts = range(self.segments)
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in starts], np.uint64
                ),
                self.budget(length),
            )
            for length in range(2, self.segments)
        ]


def fingerprint_texts(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of its shingles' XXH64 hashes."""
    words = TokenizedTexts(texts, NON_SPACE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], shingle_counts)
    text_indices = words.owner[starts]
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.first[text_indices + 1])
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = np.hstack(
        [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


@keeps_only_result
def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_rows: int = 256
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (a signed integer), ``component_id``
    (the group's lowest id), ``group_size`` and ``kept`` (true for the row with that id). No matching pair is missed.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    Null, empty and blank texts have fingerprint 0 and are matched normally; long texts are not truncated. A tied
    bit is 0. Duplicate rows get identical results. Null ids sort last, and ties are broken by ``text_hash``. Empty
    input gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_udf = make_text_udf(
        lambda texts: [fingerprint_texts(texts, shingle_words)], "bits BIGINT"
    )
    fingerprints = materialize(
        docs.select("doc_id", text_hash(), simhash_udf("text").bits.alias("node"))
    )
    leader_expr = "min((doc_id IS NULL AS unnamed, doc_id, text_hash)) AS leader"
    nodes = materialize(
        aggregate(fingerprints, ["node"], leader_expr, "count(*) AS copies")
    )
    components = fingerprint_components(nodes.select("node"), max_distance, tile_rows)
    groups = aggregate(
        nodes.join(components, "node"),
        ["component"],
        "min(leader) AS leader",
        "sum(copies) AS size",
    )
    return lookup_join(
        fingerprints, lookup_join(components, groups, ["component"]), ["node"]
    ).selectExpr(
        "doc_id",
        "text_hash",
        "node AS fingerprint",
        "leader.doc_id AS component_id",
        "size AS group_size",
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, with all columns, even if that row has exact duplicates."""
    groups = simhash_groups(docs, shingle_words, max_distance).filter("group_size > 1")
    duplicate_keys = aggregate(
        groups, ["doc_id", "text_hash"], "count(*) AS repeats", "any(kept) AS kept"
    )
    duplicate_keys = materialize(duplicate_keys.filter("NOT kept OR repeats > 1"))
    unique_docs = filter_documents_by_keys(docs, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    hash_col = unique_column_name(docs, "text_hash")
    repeated_docs = filter_documents_by_keys(
        docs, repeated_keys, "left_semi"
    ).withColumn(hash_col, text_hash())
    return unique_docs.union(
        repeated_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


@keeps_only_result
def fingerprint_components(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Label each distinct fingerprint (``node``) with the lowest one in its connected component (``component``)."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    ring = Ring.sized_for(nodes.count(), max_distance)
    keys_sql = ", ".join(
        f"({start}Y, {np.uint64(mask).view(np.int64)}L)" for start, mask in ring.keys()
    )
    members = nodes.selectExpr(
        "node", f"inline(array({keys_sql})) AS (start, mask)"
    ).selectExpr("xxhash64(start, mask, node & mask) AS bucket", "start", "node")

    def find_edges(tiles: DataFrame) -> DataFrame:
        return materialize(
            compare_tiles(
                tiles, partial(_find_spanning_edges, ring), "a BIGINT, b BIGINT"
            )
        )

    def merge_families(families: DataFrame, edges: DataFrame) -> DataFrame:
        components = label_components(
            distinct(edges, "explode(array(a, b)) AS node"), edges
        )
        joined = lookup_join(
            families,
            components.selectExpr("node AS family", "component"),
            ["family"],
            "left",
        )
        return joined.selectExpr("node", "coalesce(component, family) AS family")

    oversized = find_oversized_buckets(members, tile_rows)
    intra_shard_edges = find_edges(
        assign_single_shard_tiles(members.selectExpr("*", "node AS family"), oversized)
    )
    families = merge_families(
        nodes.selectExpr("node", "node AS family"), intra_shard_edges
    )
    if not oversized.isEmpty():
        families = materialize(families)
        oversized_members = materialize(
            lookup_join(members, oversized, ["bucket"], "left_semi").join(
                families, "node"
            )
        )
        families = merge_families(
            families,
            find_edges(covering_tiles(oversized_members, oversized, tile_rows)),
        )
    return families.withColumnRenamed("family", "component")


def _find_spanning_edges(
    ring: Ring, members: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return a spanning forest of the families linked by matches within the tiles, with at most one edge per member."""
    fingerprints = members["node"].to_numpy().view(np.uint64)
    starts = members["start"].to_numpy()
    families, family_indices = np.unique(
        members["family"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(families))
    chains = ring.chains()
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    active = np.arange(len(fingerprints))
    for offset in range(1, np.diff(bounds).max()):
        active = active[active + offset < tile_ends[active]]
        left = active
        diff_bits = fingerprints[active] ^ fingerprints[active + offset]
        for masks, threshold in chains:
            viable = np.bitwise_count(diff_bits & masks[starts[left]]) <= threshold
            left, diff_bits = left[viable], diff_bits[viable]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        union_sets(roots, family_indices[left], family_indices[left + offset])
    is_merged = roots != np.arange(len(roots))
    return pa.record_batch({"a": families[is_merged], "b": families[roots[is_merged]]})
