"""A versioned store that publishes multiple tables atomically.

A job writes new folders alongside the existing ones, then commits a small manifest that lists the folders
of every table. Readers use the latest manifest, so they see all of a job's writes or none of them.
Nothing is overwritten, and unchanged folders are referenced again rather than copied::

    <root>/data/<table>/<write>/                    written by Spark
    <root>/data/<table>/<write>/part=<label>/       the same for a partitioned table
    <root>/releases/<number>.json                   the manifest of one release
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import astuple, dataclass, replace
from typing import Any, Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taktline.errors import MissingInputError, PublishConflictError
from taktline.operators.relational import conform_to_schema, distinct, empty_table
from taktline.operators.skew import lookup_join, filter_by_keys
from taktline.sources import gtfs_csv
from taktline.sources.filesystem import SharedPath
from taktline.tables import Tables, map_concurrently

FileFormat = Literal["parquet", "csv", "csv.gz"]

# When appends leave a table or partition with more folders than this, the smaller half is compacted.
MAX_PARTS = 64
BUCKETS_SETTING = "spark.taktline.buckets"
DEFAULT_BUCKETS = 32


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: ``label`` is a SQL expression over ``columns`` that yields the partition value.

    Reading or replacing keys touches only their partitions. A table's partitioning does not change once set.
    """

    columns: tuple[str, ...]
    label: str

    @classmethod
    def by_hash(cls, spark: SparkSession, *columns: str) -> Self:
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        hash_inputs = ", ".join(f"string({column})" for column in columns)
        return cls(columns, f"pmod(xxhash64({hash_inputs}), {num_buckets})")

    @classmethod
    def by_value(cls, column: str) -> Self:
        """Partition by a string column. Values unsafe for a path are sanitized and get a hash suffix to stay unique."""
        sanitized = f"left(regexp_replace({column}, '[^A-Za-z0-9_]', '_'), 100)"
        hashed = f"concat_ws('-', {sanitized}, hex(xxhash64({column})))"
        return cls(
            (column,),
            f"if({sanitized} = {column} AND {column} != '', {column}, {hashed})",
        )


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. ``parts`` lists folders relative to the store's root, or full URIs of external (adopted) data."""

    schema: StructType
    parts: tuple[str, ...] = ()
    file_format: FileFormat = "parquet"
    partitioning: Partitioning | None = None


class TableStore:
    """A folder that holds the releases of a set of tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def release_numbers(self) -> list[int]:
        """Return all release numbers in ascending order."""
        names = SharedPath(self.spark, f"{self.root}/releases").child_names()
        return sorted(
            int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name)
        )

    def release(self, number: int) -> "Release":
        """Load a release by number. Release 0 is the empty initial state."""
        if not number:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.manifest(number).read_text())
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(table["parts"]),
                table["format"],
                (
                    Partitioning(*table["partitioning"])
                    if table.get("partitioning")
                    else None
                ),
            )
            for name, table in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["marks"])

    def latest(self) -> "Release":
        """Return the latest release, or release 0 if nothing has been published."""
        return self.release(max(self.release_numbers(), default=0))

    def published(self) -> "Release":
        """Return the latest release, or raise ``MissingInputError`` if nothing has been published."""
        release = self.latest()
        if not release.number:
            raise MissingInputError(f"nothing has been published in {self.root}")
        return release

    def draft(self) -> "Draft":
        """Start a draft of the next release, based on the latest one."""
        base = self.latest()
        return Draft(self, base.number + 1, dict(base.stored), dict(base.marks))

    def publish(self, tables: Tables) -> "Release":
        """Write the tables and publish them atomically."""
        with self.draft() as draft:
            draft.put_all(tables)
            return draft.publish()

    def unused_folders(self, retain_last: int) -> list[str]:
        """List managed folders that the last ``retain_last`` releases do not reference and that can be deleted.

        Excludes external data and anything that a running job may still publish.
        """
        if retain_last < 1:
            raise ValueError("the newest release is always kept")
        retained = [
            self.release(number) for number in self.release_numbers()[-retain_last:]
        ]
        referenced_parts = {
            part
            for release in retained
            for table in release.stored.values()
            for part in table.parts
        }
        referenced_parents = {part.rpartition("/")[0] for part in referenced_parts}

        def list_children(folder: str) -> list[str]:
            names = SharedPath(self.spark, f"{self.root}/{folder}").child_names()
            return [
                f"{folder}/{name}"
                for name in sorted(names)
                if not name.startswith(("_", "."))
            ]

        write_paths = (
            [path for table in list_children("data") for path in list_children(table)]
            if retained
            else []
        )
        candidates = (
            path
            for path in write_paths
            if _parse_release_number(path) <= retained[-1].number
        )
        parts = (
            part
            for path in candidates
            for part in (list_children(path) if path in referenced_parents else [path])
        )
        return [f"{self.root}/{part}" for part in parts if part not in referenced_parts]

    def manifest(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/releases/{number:08d}.json")


class Release(Mapping[str, DataFrame]):
    """A snapshot of the store's tables. ``marks`` holds commit metadata that jobs use to detect completed work."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        stored: dict[str, StoredTable],
        marks: dict[str, Any],
    ) -> None:
        self.store = store
        self.number = number
        self.stored = stored
        self.marks = marks

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self.stored[name])

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        return self._paths(self.stored[name])

    def rows_with(self, name: str, keys: DataFrame) -> DataFrame:
        """Return a table's rows that match ``keys``, pruning partitions that cannot contain them."""
        return filter_by_keys(
            self._read(_prune_partitions(self.stored[name], keys)), keys
        )

    def written_since(self, number: int) -> "Release":
        """Return a view of the folders written in release ``number`` or later. External folders count as release 0."""
        recent_tables = {
            name: replace(table, parts=parts)
            for name, table in dict(self.stored).items()
            if (
                parts := tuple(
                    part
                    for part in table.parts
                    if _parse_release_number(part) >= number
                )
            )
        }
        return Release(self.store, self.number, recent_tables, self.marks)

    def _paths(self, table: StoredTable) -> list[str]:
        return [
            f"{self.store.root}/{part}" if _is_managed(part) else part
            for part in table.parts
        ]

    def _read(self, table: StoredTable) -> DataFrame:
        spark = self.store.spark
        if not table.parts:
            return empty_table(spark, table.schema)
        if table.file_format in ("csv", "csv.gz"):
            return gtfs_csv.read_csv(spark, self._paths(table), table.schema)
        return spark.read.schema(table.schema).parquet(*self._paths(table))


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until ``publish``.

    Used as a context manager, it deletes any unpublished writes on exit.
    """

    def __init__(
        self,
        store: TableStore,
        number: int,
        stored: dict[str, StoredTable],
        marks: dict[str, Any],
    ) -> None:
        super().__init__(store, number, stored, marks)
        self._unpublished: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the folders that this draft wrote but did not publish."""
        while self._unpublished:
            SharedPath(self.store.spark, self._unpublished.pop()).remove_tree()

    def declare(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create a table, or add missing columns to its schema. New columns are null in existing rows."""
        table = self.stored.get(name) or StoredTable(schema)
        merged_schema = StructType(
            [
                *table.schema,
                *(field for field in schema if field.name not in table.schema.names),
            ]
        )
        self.stored[name] = replace(
            table, schema=merged_schema, partitioning=table.partitioning or partitioning
        )

    def adopt(self, name: str, schema: StructType, path: str) -> None:
        """Register external Parquet data as a table's initial contents. The external files are never modified."""
        self.stored[name] = StoredTable(
            schema, (SharedPath(self.store.spark, path).uri(),)
        )

    def frozen(self) -> Release:
        """Return a snapshot of the draft that is unaffected by later writes."""
        return Release(self.store, self.number, dict(self.stored), dict(self.marks))

    def put(
        self, name: str, df: DataFrame, file_format: FileFormat = "parquet"
    ) -> DataFrame:
        """Create or replace a table and return the written rows."""
        self.stored[name] = self._write(
            name, StoredTable(df.schema, file_format=file_format), df
        )
        return self[name]

    def put_all(self, tables: Tables, file_format: FileFormat = "parquet") -> None:
        """Create or replace several tables concurrently."""
        map_concurrently(
            self.store.spark,
            tables,
            lambda name: self.put(name, tables[name], file_format),
        )

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data, preserving its schema, and return the written rows."""
        self.stored[name] = self._write(name, self.stored[name], df)
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table and return the written rows. Missing columns are null; extra columns are dropped."""
        table = self.stored.get(name) or StoredTable(df.schema)
        written = self._write(name, table, df)
        self.stored[name] = self._compacted(
            name, replace(table, parts=table.parts + written.parts)
        )
        return self._read(written)

    def append_all(self, tables: Tables) -> Tables:
        """Append to several tables concurrently."""
        return map_concurrently(
            self.store.spark, tables, lambda name: self.append(name, tables[name])
        )

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the folders that contain any of the keys by applying ``transform``. Other folders are unchanged."""
        table = self.stored[name]
        affected_parts = self._parts_holding(_prune_partitions(table, keys), keys)
        if affected_parts:
            written = self._write(
                name, table, transform(self._read(replace(table, parts=affected_parts)))
            )
            unchanged_parts = tuple(
                part for part in table.parts if part not in affected_parts
            )
            self.stored[name] = replace(
                table,
                parts=unchanged_parts
                + (() if self._read(written).isEmpty() else written.parts),
            )

    def remove_keys(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``. Keys must not be null."""
        if name in self:
            self.rewrite(
                name, keys, lambda df: lookup_join(df, keys, keys.columns, "left_anti")
            )

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Upsert by deleting the rows that match ``keys`` and appending ``df``. Return the written rows."""
        self.remove_keys(name, keys)
        return self.append(name, df)

    def publish(self, **marks: Any) -> Release:
        """Commit the draft, making all tables visible to readers atomically."""
        self.marks.update(marks)
        tables = {
            name: {
                "format": table.file_format,
                "parts": table.parts,
                "partitioning": table.partitioning and astuple(table.partitioning),
                "schema": table.schema.jsonValue(),
            }
            for name, table in sorted(self.stored.items())
        }
        # An interrupted manifest write may still have committed, so allow cleanup only after a definite conflict.
        pending_folders, self._unpublished = self._unpublished, []
        if not self.store.manifest(self.number).create_text(
            json.dumps({"marks": self.marks, "tables": tables})
        ):
            self._unpublished = pending_folders
            raise PublishConflictError(
                f"release {self.number} of {self.store.root} was published by another job"
            )
        return self.frozen()

    def _write(self, name: str, table: StoredTable, df: DataFrame) -> StoredTable:
        """Write ``df`` to a new folder and return a copy of ``table`` that references only the new data."""
        write_path = f"data/{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.store.root}/{write_path}"
        self._unpublished.append(folder)
        df = df if df.schema == table.schema else conform_to_schema(df, table.schema)
        if table.partitioning:
            partitioned_df = df.selectExpr(
                "*", f"{table.partitioning.label} AS part"
            ).hint("rebalance", "part")
            partitioned_df.sortWithinPartitions(
                "part", *table.partitioning.columns
            ).write.partitionBy("part").parquet(folder)
            names = sorted(SharedPath(self.store.spark, folder).child_names())
            return replace(
                table,
                parts=tuple(
                    f"{write_path}/{name}" for name in names if name.startswith("part=")
                ),
            )
        if table.file_format in ("csv", "csv.gz"):
            gtfs_csv.write_csv(df, folder, compressed=table.file_format == "csv.gz")
        else:
            df.write.parquet(folder)
        return replace(table, parts=(write_path,))

    def _compacted(self, name: str, table: StoredTable) -> StoredTable:
        folders_by_partition = defaultdict(list)
        for part, path in zip(table.parts, self._paths(table)):
            folders_by_partition[_parse_partition_label(part)].append((part, path))
        small_parts = ()
        for folders in folders_by_partition.values():
            if len(folders) > MAX_PARTS:
                parts_by_size = sorted(
                    (SharedPath(self.store.spark, path).size(), part)
                    for part, path in folders
                )
                small_parts += tuple(
                    part for _, part in parts_by_size[: MAX_PARTS // 2 + 1]
                )
        if not small_parts:
            return table
        compacted = self._write(
            name, table, self._read(replace(table, parts=small_parts))
        )
        return replace(
            table,
            parts=(
                *(part for part in table.parts if part not in small_parts),
                *compacted.parts,
            ),
        )

    def _parts_holding(self, table: StoredTable, keys: DataFrame) -> tuple[str, ...]:
        managed_table = replace(table, parts=tuple(filter(_is_managed, table.parts)))
        matched_folders = set()
        if managed_table.parts:
            folder_expr = "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) AS folder"
            stored_keys = self._read(managed_table).selectExpr(
                *keys.columns, folder_expr
            )
            matched_folders = {
                row.folder
                for row in distinct(
                    filter_by_keys(stored_keys, keys), "folder"
                ).collect()
            }

        def contains_any_key(part: str) -> bool:
            if _is_managed(part):
                return "/".join(part.split("/")[-2:]) in matched_folders
            return not filter_by_keys(
                self._read(replace(table, parts=(part,))), keys
            ).isEmpty()

        return tuple(filter(contains_any_key, table.parts))


def _prune_partitions(table: StoredTable, keys: DataFrame) -> StoredTable:
    """Return the table restricted to the partitions that may contain the keys."""
    if not any(map(_parse_partition_label, table.parts)) or not set(
        table.partitioning.columns
    ) <= set(keys.columns):
        return table
    labels = {
        None,
        *(
            str(label)
            for (label,) in distinct(keys, table.partitioning.label).collect()
        ),
    }
    return replace(
        table,
        parts=tuple(
            part for part in table.parts if _parse_partition_label(part) in labels
        ),
    )


def _is_managed(part: str) -> bool:
    return part.startswith("data/")


def _parse_partition_label(part: str) -> str | None:
    return part.partition("/part=")[2] or None if _is_managed(part) else None


def _parse_release_number(part: str) -> int:
    return int(part.split("/")[2].split("-")[0]) if _is_managed(part) else 0
