import numpy as np
import pytest

from taktline.llm import embedding_dedup
from taktline.llm.embedding_dedup import embedding_groups
from taktline.llm.lattice import NEIGHBOURS, LatticeHash, nearest_points
from taktline.llm.queries import embedding_duplicates, read_corpus
from taktline.llm.sketches import SignSketch
from taktline.llm.tiles import covering_tiles
from tests.llm.corpus import (
    collect_by_id,
    label_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(vectors, cosines, rng):
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def groups(spark, vectors, **options):
    df = spark.createDataFrame(
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    rows = sorted(embedding_groups(df, **options).collect())
    return np.array([row.n_links for row in rows]), [row.component_id for row in rows]


def exact_adjacency_matrix(vectors):
    return (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93
    ) & ~np.eye(len(vectors), dtype=bool)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_points(points)
    assert (
        len(NEIGHBOURS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    min_neighbour_sq_dist = (
        ((points[:, None] - nearest[:, None] - NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    )
    assert (((points - nearest) ** 2).sum(axis=1) <= min_neighbour_sq_dist).all()


@pytest.mark.parametrize("vectors", [100, 10**6, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(vectors):
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.normal(size=(300, 64)))
    lattice = LatticeHash.sized_for(vectors, 0.93, 0.995)
    anchor_cells = lattice.cells(anchors)
    neighbour_cells = lattice.cells(sample_vectors_at_cosine(anchors, 0.93, rng))
    assert (
        (anchor_cells == neighbour_cells[..., :1])
        | (neighbour_cells == anchor_cells[..., :1])
    ).any(axis=(1, 2)).mean() > 0.97
    assert (anchor_cells[1:, :, 0] == anchor_cells[:-1, :, 0]).mean() < 1000 / vectors


@pytest.mark.parametrize("miss", [0.1, 1e-4])
def test_sketch_false_negative_rate_at_threshold_is_within_bound(miss):
    rng = np.random.default_rng(4)
    anchors = normalize_vectors(rng.normal(size=(2000, 96)))
    sketch = SignSketch.sized_for(0.93, miss)
    unrelated = normalize_vectors(rng.normal(size=(500, 96)))
    has_candidate = sketch.has_partner(
        sketch.of(
            np.vstack(
                [anchors, sample_vectors_at_cosine(anchors, 0.93, rng), unrelated]
            )
        ),
        np.arange(2000),
    )
    assert (
        has_candidate[:2000].tolist() == has_candidate[2000:4000].tolist()
        and not has_candidate[4000:].any()
    )
    assert has_candidate[:2000].mean() >= 1 - 1.2 * miss - 0.001


def test_vectors_without_candidates_are_pruned_before_tiling(spark, monkeypatch):
    rng, node_counts = np.random.default_rng(5), []

    def spy_covering_tiles(members, *args):
        node_counts.append(members.select("node").distinct().count())
        return covering_tiles(members, *args)

    monkeypatch.setattr(embedding_dedup, "covering_tiles", spy_covering_tiles)
    unrelated = normalize_vectors(rng.normal(size=(600, 64)))
    degrees, _ = groups(
        spark,
        np.vstack([unrelated, sample_vectors_at_cosine(unrelated[:10], 0.98, rng)]),
    )
    assert node_counts == [20] and np.flatnonzero(degrees).tolist() == [
        *range(10),
        *range(600, 610),
    ]


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    degrees, components = groups(
        spark, np.array([[1.0, -0.0], [1.0, 0.0], [-0.0, 1.0]])
    )
    assert degrees.tolist() == [1, 1, 0] and components == [0, 0, 2]


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.normal(size=(400, 64)))
    vectors = np.vstack(
        [
            anchors,
            7 * sample_vectors_at_cosine(anchors, rng.uniform(0.92, 0.94, 400), rng),
        ]
    )
    degrees, _ = groups(spark, vectors)
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= expected).all() and degrees.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.parametrize("tile_rows", [16, 2000])
def test_dense_clusters_and_chains_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(3)
    centre = np.repeat(normalize_vectors(rng.normal(size=(1, 32))), 150, axis=0)
    chain = [normalize_vectors(rng.normal(size=(1, 32)))]
    for _ in range(40):
        chain.append(sample_vectors_at_cosine(chain[-1], 0.95, rng))
    tight_cluster = sample_vectors_at_cosine(centre, 0.997, rng)
    loose_cluster = sample_vectors_at_cosine(centre, rng.uniform(0.9, 0.99, 150), rng)
    unrelated = rng.normal(size=(60, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                centre[:20],
                tight_cluster,
                loose_cluster,
                loose_cluster[:9],
                *chain,
                unrelated,
            ]
        )
    )
    degrees, components = groups(spark, vectors, tile_rows=tile_rows, recall=1 - 1e-9)
    expected = exact_adjacency_matrix(vectors)
    assert degrees.tolist() == expected.sum(axis=1).tolist()
    assert components == label_connected_components(
        len(vectors), zip(*np.nonzero(expected))
    )


def test_invalid_or_incomparable_rows_are_singletons_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    result = embedding_groups(
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "node", "n_links", "comparable"
        )
    )
    expected = {row[0]: (row[0], 0, row[0], True) for row in rows}
    expected |= {
        30: (30, 3, 30, True),
        31: (31, 3, 30, False),
        None: (None, 3, 30, False),
    }
    assert collect_by_id(result, "vec_id") == expected and result.count() == len(rows)


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, small):
    rows = sorted(read_corpus(spark, small, "embeddings").collect())
    labels = np.array([row.label for row in rows])
    expected = exact_adjacency_matrix(np.array([row.embedding for row in rows])) & (
        labels == labels[:, None]
    )
    results = sorted(embedding_duplicates(spark, small).collect())
    assert [row.n_links for row in results] == expected.sum(axis=1).tolist()
