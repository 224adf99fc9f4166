"""Spark session configuration for the registry jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Tuning for dumps that consist of many small files.
MANY_FILES_SETTINGS = {
    # Listing the region directories of twenty dumps is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    # By default, file listing launches one task for each path passed to a scan.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # By default, a task reads at most 32 files, however small they are.
    "spark.sql.files.openCostInBytes": "128k",
}

# Performance tuning only. Results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A table has at most 100 region partitions, which are faster to list on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Iterative jobs and merges rerun the same few plans, so keep planning overhead low.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid the sort-based fallback: the few thousand sketches per (region, year) fit in memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_lock = threading.Lock()
_override_ref_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("zipgrove").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Apply `MANY_FILES_SETTINGS` until the session's last active `many_files` context exits."""
    with _lock:
        if not _override_ref_counts[spark]:
            _saved_settings[spark] = _swap_settings(spark, MANY_FILES_SETTINGS)
        _override_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[spark] -= 1
            if not _override_ref_counts[spark]:
                del _override_ref_counts[spark]
                _swap_settings(spark, _saved_settings.pop(spark))


def _swap_settings(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    """Apply `settings` to the session and return their previous values."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return previous_settings
