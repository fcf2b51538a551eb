"""Run independent writes concurrently, so small writes use capacity a large one leaves idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background_writes(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(write_fn, *args)``. On exit, wait for all writes and raise the first error.

    Each write inherits the caller's job group, so it is cancelled together with the caller.
    """
    futures: list[Future] = []

    with ThreadPoolExecutor(thread_name_prefix="changeloom-write") as pool:

        def submit(write_fn: Callable[..., object], *args: object) -> Future:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(write_fn), *args)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
