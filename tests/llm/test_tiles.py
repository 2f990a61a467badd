from collections import defaultdict
from itertools import combinations

import numpy as np

from taktline.llm.tiles import covering_tiles, find_oversized_buckets, union_sets
from tests.llm.corpus import label_connected_components


def group_into_tiles(members_df, tile_rows):
    tiles = defaultdict(list)
    for row in covering_tiles(
        members_df, find_oversized_buckets(members_df, tile_rows), tile_rows
    ).collect():
        tiles[row.bucket, row.low_shard, row.high_shard].append(row.node)
    return list(tiles.values())


def test_small_tiles_cover_all_cross_component_pairs_in_oversized_bucket(spark):
    members_df = spark.range(120).selectExpr(
        "7L AS bucket", "id AS node", "if(id < 70, 0, id) AS family"
    )
    tiles = group_into_tiles(members_df, 10)
    covered_pairs = {pair for tile in tiles for pair in combinations(sorted(tile), 2)}
    assert covered_pairs >= {
        (low, high) for low, high in combinations(range(120), 2) if high >= 70
    }
    assert max(map(len, tiles)) < 40


def test_skips_comparisons_within_large_component(spark):
    members_df = spark.range(5000).selectExpr(
        "7L AS bucket", "id AS node", "if(id < 4995, 0, id) AS family"
    )
    assert sum(map(len, group_into_tiles(members_df, 50))) < 6000
    assert group_into_tiles(members_df.filter("family = 0"), 50) == []


def test_union_sets_uses_smallest_member_as_root():
    left, right = np.random.default_rng(4).integers(0, 300, (2, 220))
    roots = np.arange(300)
    union_sets(roots, left[:100], right[:100])
    union_sets(roots, left[100:], right[100:])
    assert roots.tolist() == label_connected_components(300, zip(left, right))
