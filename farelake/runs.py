"""Helpers for labelling, timing, retrying and concurrently running Spark jobs."""

import logging
import time
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

T = TypeVar("T")

JOB_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.interruptOnCancel",
)


@contextmanager
def labelled_run(spark: SparkSession, name: str) -> Iterator[None]:
    """Run the block's Spark jobs in a job group, log the outcome and re-raise any exception."""
    sc = spark.sparkContext
    previous_properties = {key: sc.getLocalProperty(key) for key in JOB_PROPERTIES}
    sc.setJobGroup(name, name)
    start_time = time.perf_counter()
    try:
        yield
    except Exception:
        logger.exception("%s failed", name)
        raise
    else:
        logger.info("%s finished in %.1f s", name, time.perf_counter() - start_time)
    finally:
        for key, value in previous_properties.items():
            sc.setLocalProperty(key, value)


def timed(action: Callable[[], T]) -> tuple[T, float]:
    """Run ``action`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    result = action()
    return result, time.perf_counter() - start_time


def with_retries(action: Callable[[], T], max_retries: int, wait_seconds: float) -> T:
    """Run an idempotent ``action``, retrying on failure up to ``max_retries`` times."""
    for attempt in range(1, max_retries + 1):
        try:
            return action()
        except Exception as error:
            logger.warning(
                "attempt %d failed, retrying in %g s: %s", attempt, wait_seconds, error
            )
            time.sleep(wait_seconds)
    return action()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run a few independent actions concurrently to use otherwise idle cores.

    Waits for all actions to finish before returning or raising. Each action inherits the caller's
    job group.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Apply ``action`` concurrently to a few names and return the results keyed by name."""
    results = run_concurrently(spark, *(partial(action, name) for name in names))
    return dict(zip(names, results, strict=True))
