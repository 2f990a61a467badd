"""Collections of named DataFrames and helpers for building and writing them concurrently."""

import contextvars
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]
Share = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 20


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping that loads each table once, on first access, so a job lists only the directories it reads.

    Exceptions are cached too, so threads waiting on a table do not each retry a failed load.
    """

    def __init__(
        self, names: Iterable[str], loader: Callable[[str], DataFrame]
    ) -> None:
        self._names = tuple(names)
        self._load = loader
        self._loaded: dict[str, DataFrame] = {}
        self._failures: dict[str, Exception] = {}
        self._locks = {name: threading.Lock() for name in self._names}

    @classmethod
    def of(cls, builders: Mapping[str, Callable[[], DataFrame]]) -> "LazyTables":
        """Create an instance from a mapping of table names to builder functions."""
        return cls(builders, lambda name: builders[name]())

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name in self._failures:
                raise self._failures[name]
            if name not in self._loaded:
                try:
                    self._loaded[name] = self._load(name)
                except Exception as exc:
                    self._failures[name] = exc
                    raise
        return self._loaded[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class once:
    """A cached property whose concurrent readers wait for a single evaluation."""

    def __init__(self, func: Callable[[Any], Any]) -> None:
        self._build = func
        self._name = func.__name__
        self.__doc__ = func.__doc__

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        cache = vars(instance)
        with cache.setdefault(f"_{self._name}_lock", threading.Lock()):
            if self._name not in cache:
                cache[self._name] = self._build(instance)
        return cache[self._name]


def unshared(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This no-op ``Share`` keeps intermediates lazy for callers that need only one table."""
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle.

    The threads inherit the caller's job group, which keeps the whole job cancellable.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Any]
) -> dict[str, Any]:
    """Apply ``action`` to each name using ``run_concurrently`` and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )
