"""Spark session setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    # Adaptive query execution (AQE) picks broadcast joins by runtime size and splits skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shopmirror", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and cluster size are left to ``spark-submit``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = 8,
) -> dict[Item, Result]:
    """Call ``func`` on each item concurrently, so small tables don't leave the cluster idle.

    Worker threads inherit the caller's job group and scheduler pool. With a concurrency of 1,
    calls run sequentially and stop at the first failure.
    """
    if concurrency == 1:
        return {item: func(item) for item in items}
    with ThreadPoolExecutor(concurrency) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
