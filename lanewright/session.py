"""SparkSession helpers with defaults tuned for this library. Any other session works too."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

_CONCURRENT_JOBS = 6
_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs share many codegen classes, and the verbose explain output for each AQE re-plan is not needed.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression doubles the time spent on building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and parallelism to ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName("lanewright")
        .config(map={**_OPTIONS, **(options or {})})
        .getOrCreate()
    )


def local_session(
    cores: int = 8, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "12g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return create_session({**local_options, **(options or {})})


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an action for each item as concurrent Spark jobs, so small jobs can use cores that large ones leave idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
