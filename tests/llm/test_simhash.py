import random
import re
from itertools import combinations, combinations_with_replacement

import pytest
from xxhash import xxh64_intdigest

from taktline.llm import simhash
from taktline.llm.queries import read_corpus, simhash_duplicates
from taktline.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint_components,
    simhash_groups,
)
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    label_connected_components,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return label_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize(
    "distance, key_segments", [(0, 1), (1, 1), (3, 2), (4, 1), (4, 2), (4, 3), (4, 4)]
)
def test_key_and_chain_filters_have_no_false_negatives(distance, key_segments):
    ring = Ring(distance, key_segments)
    keys, chains = ring.keys(), ring.chains()
    for num_bits in range(distance + 1):
        for segments in combinations_with_replacement(range(ring.segments), num_bits):
            diff_bits = sum(
                1 << 64 * segment // ring.segments + offset
                for offset, segment in enumerate(segments)
            )
            assert any(
                diff_bits & mask == 0
                and all(
                    (diff_bits & int(masks[start])).bit_count() <= max_bits
                    for masks, max_bits in chains
                )
                for start, mask in keys
            )


def test_key_length_grows_with_corpus_size():
    assert [
        Ring.sized_for(count, 4).key_segments
        for count in (0, 10**5, 10**8, 10**10, 10**11)
    ] == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("bucket_rows, tile_rows", [(64, 1000), (64, 8), (1e-5, 16)])
def test_components_match_brute_force(spark, monkeypatch, bucket_rows, tile_rows):
    monkeypatch.setattr(simhash, "TYPICAL_BUCKET_ROWS", bucket_rows)
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(700):
        base_fingerprint = (
            fingerprints[0] if rng.random() < 0.5 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted({value - 2**63 for value in fingerprints})
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node BIGINT"
    )
    components = dict(fingerprint_components(nodes_df, 4, tile_rows).collect())
    assert [components[value] for value in fingerprints] == [
        fingerprints[root] for root in reference_components(fingerprints)
    ]


def test_edge_case_and_long_texts_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  b\tc\nd e",
        "one",
        generate_text(1, 40_000),
        generate_text(1, 40_000) + " end",
    ]
    rows_by_id = collect_by_id(
        simhash_groups(
            with_conflicting_columns(
                documents(spark, texts), "node", "fingerprint", "text_hash"
            )
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    assert [
        rows_by_id[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert [
        rows_by_id[doc_id].component_id for doc_id in range(len(texts))
    ] == reference_components(fingerprints)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    texts = [first, first, first, second, second, third, third]
    ids = [4, 4, 9, 4, None, None, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "text_hash"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == sorted(
        [(first, 4), (second, 4), (third, None)]
    )


def test_empty_input_has_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small):
    rows = sorted(read_corpus(spark, small).select("doc_id", "text").collect())
    fingerprints = [reference_simhash(row.text) for row in rows]
    roots = reference_components(fingerprints)
    expected = [
        (row.doc_id, f"{bits:016x}", rows[root].doc_id)
        for row, bits, root in zip(rows, fingerprints, roots)
    ]
    assert (
        sorted(row[:3] for row in simhash_duplicates(spark, small).collect())
        == expected
    )
