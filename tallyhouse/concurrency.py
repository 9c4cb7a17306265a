"""Submit independent Spark jobs concurrently so that small tables do not queue behind a large one."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to every item using up to ``limit`` threads, and return the results in input order.

    On the first error, running jobs are cancelled, pending items are skipped, and the error is re-raised.
    """
    sc = spark.sparkContext
    job_tag = f"tallyhouse-{uuid4().hex}"
    errors: list[BaseException] = []

    def process_item(item: Item) -> Result | None:
        if errors:
            return None
        sc.addJobTag(job_tag)
        try:
            return func(item)
        except BaseException as error:
            errors.append(error)
            sc.cancelJobsWithTag(job_tag)
            return None

    with ThreadPoolExecutor(limit) as pool:
        # Wrap once per item, because each call needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_item), item)
            for item in items
        ]
    if errors:
        raise errors[0]
    return [future.result() for future in futures]
