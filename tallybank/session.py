"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse a few hundred plans, so enlarge the cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Active override count and original value for each (session, setting) pair.
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}
_overrides_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName("tallybank")
    return builder.config(map=SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session-wide setting and restore it when the last active override exits."""
    key = spark, setting
    with _overrides_lock:
        _original_settings.setdefault(key, spark.conf.get(setting))
        spark.conf.set(setting, value)
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _overrides_lock:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                spark.conf.set(setting, _original_settings.pop(key))


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins in this block, so neither side is collected to the driver.

    Spark estimates a join input from its file size and the fraction of columns selected, which
    badly underestimates exploded rows or the ids of a sparse log. The setting is session-wide and
    is restored when the last active override exits.
    """
    with overriding(spark, BROADCAST_SETTING, "-1"):
        yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle.

    Actions inherit the caller's job group and scratch scope. If one fails, its exception is raised
    after the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
