import pickle
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from taktline.llm import queries, words
from taktline.llm.token_files import (
    TokenDataset,
    TokenShard,
    read_documents,
    get_tokenizer_path,
    write_token_files,
)
from taktline.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CHARACTERS = " \n\t\r\x0b\x1c\x85  　'.,<|_-7séÿ×Ωж日🙂"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "The", "  ", "\n\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    slices = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in slices
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(database=None, deadline=None, max_examples=2000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_matches_tokenizer_for_low_code_points(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 1000)
    texts = [
        f"the{chr(code_point)}re {chr(code_point) * 2}" for code_point in range(0x500)
    ]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    texts = ["It's 10.5  Degrees!", ""]
    assert encode_texts(Encoder(word_tokenizer.to_str()), texts) == [
        reference_token_ids(word_tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("length", [1, 64])
def test_documents_round_trip_in_id_order(
    spark, tokenizer, path, tmp_path, monkeypatch, length
):
    monkeypatch.setattr(words, "SLICE_BYTES", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "# the end id is an ordinary token #",
        generate_text(1, 20_000),
        *(generate_text(n, n) for n in range(80)),
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        (5, texts[-5]),
        (-3, "first"),
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"),
        "origin",
        "text_hash",
        "ids",
    )
    output_dir = str(tmp_path / "with blank and 100%")
    write_token_files(docs_df, output_dir, path, 2, length)

    offset, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    assert read_documents(spark, output_dir).orderBy("start").collect() == expected


def test_shards_support_zero_copy_random_access(spark, tokenizer, path, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(40)]
    manifest = (
        write_token_files(documents(spark, texts), str(tmp_path), path, 2, 128)
        .orderBy("first_token")
        .collect()
    )
    baseline_bytes = pa.total_allocated_bytes()
    shards = [TokenShard(str(tmp_path / row.file)) for row in manifest]
    sequences = [shard[index] for shard in shards for index in range(len(shard))]
    assert pa.total_allocated_bytes() <= baseline_bytes and not any(
        ids.flags.owndata for ids, _ in sequences
    )
    assert [len(shard) for shard in shards] == [row.sequences for row in manifest]
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(128, 128)}
    unmasked_tokens = [
        token
        for ids, mask in sequences
        for token in ids[mask.to_numpy(zero_copy_only=False)]
    ]
    assert unmasked_tokens == [
        token for text in texts for token in (*reference_token_ids(tokenizer, text), 2)
    ]


def test_partitions_with_disjoint_id_ranges_map_directly_to_shards(
    spark, path, tmp_path
):
    docs_df = spark.range(0, 90, numPartitions=3).selectExpr(
        "100 - id AS doc_id", "'word' AS text"
    )
    manifest_df = write_token_files(docs_df, str(tmp_path), path, 2).select(
        "first_token", "shard", "first_id", "last_id"
    )
    assert sorted(manifest_df.collect()) == [
        (0, 2, 11, 40),
        (60, 1, 41, 70),
        (120, 0, 71, 100),
    ]
    assert dict(row[:2] for row in read_documents(spark, str(tmp_path)).collect()) == {
        11 + n: 2 * n for n in range(90)
    }


def test_dataset_indexes_sequences_across_shards_in_document_order(
    spark, tokenizer, path, tmp_path
):
    docs_df = spark.range(0, 90, numPartitions=3).selectExpr(
        "90 - id AS doc_id", "concat('number ', 90 - id) AS text"
    )
    write_token_files(docs_df, str(tmp_path), path, 2, 7)
    dataset = TokenDataset(str(tmp_path), open_shards=1)
    sequences = list(dataset)
    unmasked_tokens = [
        token
        for ids, mask in sequences
        for token in ids[mask.to_numpy(zero_copy_only=False)]
    ]
    assert unmasked_tokens == [
        token
        for n in range(1, 91)
        for token in (*reference_token_ids(tokenizer, f"number {n}"), 2)
    ]
    assert len(dataset) == len(sequences) and not any(
        ids.flags.owndata for ids, _ in sequences
    )
    assert (
        pickle.loads(pickle.dumps(dataset))[-1][0].tolist() == sequences[-1][0].tolist()
    )


def test_hot_key_is_distributed_across_shards(spark, path, tmp_path):
    docs_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    manifest = write_token_files(docs_df, str(tmp_path), path, 2).collect()
    assert (
        sum(row.documents for row in manifest) == 4000
        and max(row.documents for row in manifest) <= 1500
    )


def test_ignores_orphan_files_and_detects_truncated_shards(spark, path, tmp_path):
    docs_df = documents(spark, ["some text"])
    shard_path = (
        tmp_path / write_token_files(docs_df, str(tmp_path), path, 2).first().file
    )
    # Simulate a partial file left by a lost executor, then a shard truncated after its schema.
    (tmp_path / "shards" / "0000000-lost.arrows").write_bytes(
        shard_path.read_bytes()[:100]
    )
    assert read_documents(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), path, 2)
    shard_path.write_bytes(
        pa.ipc.open_stream(shard_path.read_bytes()).schema.serialize().to_pybytes()
    )
    with pytest.raises(PythonException, match="0 of the 3 tokens"):
        read_documents(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_dataset(spark, path, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), path, 2).collect() == []
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert list(TokenDataset(str(tmp_path))) == []


def test_query_returns_every_document(spark, tokenizer, small):
    offset, expected = 0, []
    for doc_id, text in sorted(
        queries.read_corpus(spark, small).select("doc_id", "text").collect()
    ):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert (
        sorted(row[:4] for row in queries.token_sequences(spark, small).collect())
        == expected
    )
