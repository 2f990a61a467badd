"""Token ids stored as Arrow stream files of fixed-length sequences, which a trainer can memory-map without copying.

A dataset is a folder with ``shards/*.arrows`` and a Parquet ``manifest`` that lists them. Each row of a shard
is one sequence: ``input_ids`` and ``attention_mask``, both fixed-size lists, and the ``documents`` that start in it.
Documents can span sequences. Only a shard's last sequence is padded, and its mask is false for the padding.

Each task attempt writes its own shard file, and only committed tasks are added to the manifest, so a lost
executor or a speculative task cannot corrupt a dataset.
"""

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from taktline.errors import MissingInputError
from taktline.llm.frames import text_hash
from taktline.llm.memory import limit_arrow_batch_size, release_memory
from taktline.llm.tokenizing import Encoder
from taktline.llm.words import offsets
from taktline.operators.relational import aggregate
from taktline.operators.skew import running_total
from taktline.sources.filesystem import SharedPath
from taktline.sources.scratch import materialize, scratch_scope

_SHARD_SCHEMA = "shard INT, file STRING, first_id BIGINT, last_id BIGINT, documents BIGINT, sequences BIGINT, tokens BIGINT"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, first_token BIGINT"
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
)


class TokenShard:
    """Random access to the sequences of one shard. Reads are zero-copy on a local or mounted disk."""

    def __init__(self, uri: str) -> None:
        self._sequences = _open_stream(uri).read_all()

    def __len__(self) -> int:
        return self._sequences.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return one sequence's token ids and attention mask."""
        return (
            self._sequences["input_ids"][index].values.to_numpy(),
            self._sequences["attention_mask"][index].values,
        )


class TokenDataset:
    """Random access to the sequences of all shards, in document order. Does not require a Spark session.

    Shards are opened lazily and kept in an LRU cache of size ``open_shards``. A pickled copy opens its own shards.
    """

    def __init__(self, folder: str, open_shards: int = 64) -> None:
        fs, root = _resolve_filesystem(folder)
        manifest = pq.read_table(f"{root}/manifest", filesystem=fs).sort_by(
            "first_token"
        )
        self._folder = folder
        self._open_shards = open_shards
        self._files = manifest["file"].to_pylist()
        self._bounds = offsets(manifest["sequences"].to_numpy())
        self._shard = lru_cache(open_shards)(TokenShard)

    def __reduce__(self) -> tuple:
        return TokenDataset, (self._folder, self._open_shards)

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return one sequence's token ids and attention mask."""
        position = range(len(self))[index]
        shard_index = np.searchsorted(self._bounds, position, side="right") - 1
        return self._shard(f"{self._folder}/{self._files[shard_index]}")[
            int(position - self._bounds[shard_index])
        ]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError("give the tokenizer's folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending order of the integer ``doc_id``.

    Returns the manifest. ``folder`` must be new, and on a file system accessible to both Spark and pyarrow. Token ids
    are 16-bit if the vocabulary fits, otherwise 32-bit. There is roughly one shard per input partition. If the
    partitions already have disjoint ``doc_id`` ranges, no text is shuffled.

    A null or empty text produces only ``end_id``; a long one spans as many sequences as it needs. Null ``doc_id``
    values sort last, ties are broken by text hash, and duplicate rows are all written. Empty input gives an empty
    manifest. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if sequence_length < 1 or not 0 <= end_id < Encoder(definition).vocabulary_size:
        raise ValueError(
            "sequences need a positive length, and the end id must be in the vocabulary"
        )
    target = SharedPath(spark, folder)
    if "manifest" in target.child_names():
        raise FileExistsError(f"{folder} holds a dataset already")
    rows = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        text_hash(),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash"]

    def write_shards(partitioned: DataFrame) -> DataFrame:
        ordered = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
        write_shard = partial(
            _write_shard, target.uri(), definition, end_id, sequence_length
        )
        return materialize(ordered.mapInArrow(write_shard, _SHARD_SCHEMA))

    with scratch_scope():
        range_exprs = (
            "min(doc_id) AS first_id",
            "if(count(doc_id) = count(*), max(doc_id), NULL) AS last_id",
        )
        id_ranges = materialize(aggregate(rows, ["origin"], *range_exprs))
        shards = write_shards(rows) if _are_ranges_disjoint(id_ranges) else None
        # Spark may partition a computed input differently between actions, so recheck the written shards.
        if shards is None or not _are_ranges_disjoint(shards):
            # Duplicate rows are interchangeable, so using their source partition as a tiebreaker lets ranges split them.
            num_partitions = max(
                id_ranges.count(), spark.sparkContext.defaultParallelism
            )
            shards = write_shards(
                rows.repartitionByRange(num_partitions, *sort_keys, "origin")
            )
        cumulative = running_total(
            shards, [], ["first_id", "shard"], "tokens", "so_far"
        )
        cumulative.selectExpr(
            "* EXCEPT (so_far)", "so_far - tokens AS first_token"
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard with its relative ``file`` path, id range, counts and first token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    The checksum covers the token ids, including the end id, as little-endian 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    schema = (
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        + ", ids ARRAY<INT>" * with_ids
    )
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return partitioned.mapInArrow(
        partial(_read_shards, SharedPath(spark, folder).uri(), with_ids), schema
    )


def _are_ranges_disjoint(id_ranges: DataFrame) -> bool:
    """Return whether the partitions' ``[first_id, last_id]`` ranges are disjoint and no ``last_id`` is null."""
    ordered = id_ranges.selectExpr(
        "*", "lag(last_id) OVER (ORDER BY first_id) AS previous"
    )
    return ordered.filter("last_id IS NULL OR previous >= first_id").isEmpty()


class _SequencePacker:
    """Packs a stream of tokenized documents into record batches of fixed-length sequences."""

    def __init__(self, length: int, dtype: np.dtype, end_id: int) -> None:
        self._length, self._end_id = length, end_id
        self._ids = np.zeros(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, int)
        self._sizes = np.zeros(0, int)
        self.documents = self.tokens = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            },
            {"end_id": str(end_id)},
        )

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.append(
            self._starts, len(self._ids) + bounds[:-1] + np.arange(len(doc_ids))
        )
        self._sizes = np.append(self._sizes, np.diff(bounds) + 1)
        self._ids = np.append(self._ids, np.insert(ids, bounds[1:], self._end_id))
        self.documents += len(doc_ids)
        self.tokens += len(ids) + len(doc_ids)

    def take(self, pad: bool = False) -> pa.RecordBatch:
        """Remove and return all full sequences. With ``pad``, also pad and return the final partial sequence."""
        num_sequences = (
            -(-len(self._ids) // self._length)
            if pad
            else len(self._ids) // self._length
        )
        capacity = num_sequences * self._length
        ids = np.full(capacity, self._end_id, self._ids.dtype)
        mask = np.zeros(capacity, bool)
        ids[: len(self._ids)], mask[: len(self._ids)] = self._ids[:capacity], True
        bounds = np.searchsorted(
            self._starts, np.arange(num_sequences + 1) * self._length
        ).astype(np.int32)
        num_docs = bounds[-1]
        columns = [
            self._doc_ids[:num_docs],
            (self._starts[:num_docs] % self._length).astype(np.int32),
            self._sizes[:num_docs],
        ]
        documents = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(columns, fields=list(_DOCUMENT_TYPE))
        )
        self._ids, self._doc_ids = self._ids[capacity:], self._doc_ids[num_docs:]
        self._starts, self._sizes = (
            self._starts[num_docs:] - capacity,
            self._sizes[num_docs:],
        )
        list_arrays = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, mask)
        ]
        return pa.record_batch([*list_arrays, documents], self.schema)


def _write_shard(
    folder: str,
    definition: str,
    end_id: int,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition)
    packer = _SequencePacker(length, encoder.dtype, end_id)
    shard_id = TaskContext.get().partitionId()
    shard_file = f"shards/{shard_id:07d}-{uuid.uuid4().hex[:12]}.arrows"
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/{shard_file}") as sink, pa.ipc.new_stream(
        sink, packer.schema
    ) as stream:
        for batch in chain([first_batch], batches):
            for row_slice, ids, bounds in encoder.encode(batch["text"]):
                packer.add(batch["doc_id"][row_slice], ids, bounds)
                stream.write_batch(packer.take())
            release_memory()
        stream.write_batch(packer.take(pad=True))
    del encoder
    release_memory()
    counts = {
        "documents": [packer.documents],
        "sequences": [-(-packer.tokens // length)],
        "tokens": [packer.tokens],
    }
    id_range = {"first_id": first_batch["doc_id"][:1], "last_id": batch["doc_id"][-1:]}
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [shard_file],
            **id_range,
            **counts,
        }
    )


def _read_shards(
    folder: str, with_ids: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        # Buffer the shard's token ids from offset ``consumed`` onward, along with the documents that start in them.
        ids, consumed, pending_docs = np.zeros(0, "<u4"), 0, []
        for batch in _open_stream(f"{folder}/{shard['file']}"):
            length = batch["input_ids"].type.list_size
            for sequence_index, entries in enumerate(batch["documents"].to_pylist()):
                sequence_start = consumed + len(ids) + sequence_index * length
                pending_docs += [
                    (
                        entry["doc_id"],
                        sequence_start + entry["offset"],
                        entry["n_tokens"],
                    )
                    for entry in entries
                ]
            ids = np.append(
                ids,
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy(),
            )
            complete_docs = [
                doc for doc in pending_docs if doc[1] + doc[2] <= consumed + len(ids)
            ]
            if not complete_docs:
                continue
            doc_ids, starts, sizes = zip(*complete_docs)
            doc_tokens = [
                ids[start - consumed : start - consumed + size]
                for start, size in zip(starts, sizes)
            ]
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": np.array(starts) + shard["first_token"],
                "n_tokens": sizes,
                "ids_crc32": [zlib.crc32(tokens) for tokens in doc_tokens],
            }
            if with_ids:
                columns["ids"] = pa.array(
                    [tokens.astype(np.int32) for tokens in doc_tokens],
                    pa.list_(pa.int32()),
                )
            yield pa.record_batch(columns)
            end = starts[-1] + sizes[-1]
            ids, consumed, pending_docs = (
                ids[end - consumed :],
                end,
                pending_docs[len(complete_docs) :],
            )
        if consumed != shard["tokens"]:
            raise OSError(
                f"{shard['file']} holds {consumed} of the {shard['tokens']} tokens that the manifest lists"
            )


def _open_stream(uri: str) -> pa.RecordBatchReader:
    fs, path = _resolve_filesystem(uri)
    source = (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
    return pa.ipc.open_stream(source)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    scheme, _, rest = uri.partition(":/")
    if not rest or scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/") if rest else uri
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{rest}")
