"""Submit independent Spark jobs concurrently, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], T]],
    after: Mapping[str, Iterable[str]] | None = None,
    max_workers: int | None = None,
) -> dict[str, T]:
    """Run the jobs in a thread pool and return their results by name.

    `after` maps a job to its dependencies, which must precede it in `jobs`. Once a job fails,
    no new jobs start, and its error is raised after the running jobs have finished.
    """
    failures: list[Exception] = []
    futures: dict[str, Future] = {}

    def run_job(job: Callable[[], T], dependencies: list[Future]) -> T | None:
        wait(dependencies)
        try:
            return None if failures else job()
        except Exception as error:
            failures.append(error)
            raise

    with ThreadPoolExecutor(max_workers=max_workers or len(jobs) or 1) as pool:
        for name, job in jobs.items():
            dependencies = [
                futures[upstream]
                for upstream in (after or {}).get(name, ())
                if upstream in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_job), job, dependencies
            )
    if failures:
        raise failures[0]
    return {name: future.result() for name, future in futures.items()}
