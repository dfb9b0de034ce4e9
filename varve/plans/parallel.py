"""Run a job on multiple tables concurrently, so small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import current_thread

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_TABLES = 8


@dataclass(frozen=True)
class TableResults[Result]:
    """A job's results and failures, keyed by table path."""

    results: dict[str, Result]
    failures: dict[str, Exception]

    def or_raise(self) -> dict[str, Result]:
        """Return the results, or raise an ``ExceptionGroup`` if any table failed."""
        if self.failures:
            failed_tables = ", ".join(self.failures)
            raise ExceptionGroup(
                f"the job failed for {failed_tables}", list(self.failures.values())
            )
        return self.results


def for_each_table[Result](
    spark: SparkSession,
    table_paths: Iterable[str],
    job: Callable[[str], Result],
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> TableResults[Result]:
    """Run a job for each table in a thread pool. A failing table does not stop the others.

    Each thread uses its own scheduler pool, so under fair scheduling the running tables share
    the cluster equally.
    """

    def run_in_scheduler_pool(path: str) -> Result:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", current_thread().name
        )
        return job(path)

    with ThreadPoolExecutor(tables_at_once, thread_name_prefix="varve-table") as pool:
        futures = {
            path: pool.submit(
                inheritable_thread_target(spark)(run_in_scheduler_pool), path
            )
            for path in table_paths
        }
    failures = {
        path: error for path, future in futures.items() if (error := future.exception())
    }
    results = {
        path: future.result()
        for path, future in futures.items()
        if path not in failures
    }
    return TableResults(results, failures)
