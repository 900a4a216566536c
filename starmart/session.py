"""Spark session setup and concurrent execution of independent Spark jobs."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # One refresh generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions on the driver is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies its own."""
    builder = SparkSession.builder.appName("starmart").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def force_skew_join_optimisation(spark: SparkSession) -> None:
    """Let adaptive query execution split skewed join partitions even if that adds a shuffle.

    By default Spark skips the optimisation in that case, so one task would process every order
    line of the shop counter's account. An existing session setting is not overridden.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")


def run_concurrently(
    spark: SparkSession, tasks: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run tasks that submit Spark jobs in threads, so small tables don't leave the cluster idle.

    The first failure cancels the other tasks' jobs and is raised once they have all finished.
    """
    sc = spark.sparkContext
    tag = f"starmart-{uuid.uuid4().hex}"

    def run_with_tag(task: Callable[[], V]) -> V:
        sc.addJobTag(tag)
        return task()

    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_with_tag), task
            )
            for name, task in tasks.items()
        }
        done, running = wait(futures.values(), return_when=FIRST_EXCEPTION)
        while running:
            sc.cancelJobsWithTag(tag)
            running = wait(running, timeout=1).not_done
    for future in done:
        future.result()
    return {name: future.result() for name, future in futures.items()}
