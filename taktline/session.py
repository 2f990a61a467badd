"""Spark session setup and the configuration that the jobs are tuned for."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
COMPRESSION_FACTOR_SETTING = "spark.sql.sources.fileCompressionFactor"
# Timetable data is highly repetitive, so rows are tens of times larger in a hash table than in Parquet.
FILE_COMPRESSION_FACTOR = 32
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
MAX_BROADCAST_BYTES = 1024**2

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full job generates several hundred classes; the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_running_jobs: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}
_running_jobs_lock = threading.Lock()


def build_session(
    app_name: str = "taktline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory, partitions and checkpoint directory come from the cluster config."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    context = spark.sparkContext
    if (
        context.master.startswith("local")
        and spark.conf.get(PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(PARTITIONS_SETTING, context.defaultParallelism)
    return spark


@contextmanager
def unpacked_sizes(spark: SparkSession) -> Iterator[None]:
    """Temporarily plan joins using estimated in-memory table sizes instead of compressed file sizes.

    Otherwise a table with millions of rows can look small enough to broadcast, and the driver collects it for each
    of a job's concurrent writes. AQE still broadcasts tables that shuffle statistics show to be small. An explicitly
    configured compression factor is preserved; otherwise the setting is reset when the last overlapping context exits.
    """
    with _override_setting(
        spark,
        COMPRESSION_FACTOR_SETTING,
        FILE_COMPRESSION_FACTOR,
        replaces=lambda current: current is None,
    ):
        yield


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the automatic broadcast join thresholds at ``MAX_BROADCAST_BYTES``.

    The thresholds apply per join, but a job has dozens of joins on tables that grow with the timetable, and every
    broadcast goes through the driver. Lower session thresholds are preserved; higher ones are restored when the
    last overlapping context exits.
    """
    cap_threshold = partial(_override_setting, spark, value=MAX_BROADCAST_BYTES)
    with (
        cap_threshold(
            BROADCAST_SETTING,
            replaces=lambda current: current is None
            or _parse_byte_size(current) > MAX_BROADCAST_BYTES,
        ),
        # When unset, the adaptive threshold falls back to spark.sql.autoBroadcastJoinThreshold.
        cap_threshold(
            ADAPTIVE_BROADCAST_SETTING,
            replaces=lambda current: current is not None
            and _parse_byte_size(current) > MAX_BROADCAST_BYTES,
        ),
    ):
        yield


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int, replaces: Callable[[str | None], bool]
) -> Iterator[None]:
    """Override a setting if ``replaces(current_value)`` is true; restore it when the last overlapping context exits."""
    key = (spark, name)
    with _running_jobs_lock:
        previous_value = spark.conf.get(name, None)
        should_override = key in _running_jobs or replaces(previous_value)
        if should_override:
            spark.conf.set(name, value)
            _original_values.setdefault(key, previous_value)
            _running_jobs[key] += 1
    try:
        yield
    finally:
        if should_override:
            with _running_jobs_lock:
                _running_jobs[key] -= 1
                if not _running_jobs[key]:
                    del _running_jobs[key]
                    if (previous_value := _original_values.pop(key)) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, previous_value)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``10m``, ``64MB`` or ``-1``, into a number of bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
