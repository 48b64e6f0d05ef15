"""Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a thread pool under the caller's job group.

    On exit, cancel pending actions and wait for running ones to finish.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)

    def submit(action: Callable, *args) -> Future:
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), *args
        )

    try:
        yield submit
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently via `background`, stopping on the first error."""
    with background(spark) as submit:
        futures = [submit(action, item) for item in items]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]


def lazy_once(action: Callable[..., Result], *args) -> Callable[[], Result]:
    """Return a thread-safe function that runs ``action`` once and caches its result or error."""
    lock, context = Lock(), copy_context()

    @cache
    def run_once() -> Future:
        future = Future()
        try:
            future.set_result(context.run(action, *args))
        except Exception as error:
            future.set_exception(error)
        return future

    def get_result() -> Result:
        with lock:
            return run_once().result()

    return get_result


@dataclass(frozen=True)
class LazyMapping(Mapping):
    """A mapping with keys known up front and values read from mappings loaded by `lazy_once`."""

    parts: Mapping[str, Callable[[], Mapping]]

    def __getitem__(self, key: str):
        return self.parts[key]()[key]

    def __iter__(self) -> Iterator[str]:
        return iter(self.parts)

    def __len__(self) -> int:
        return len(self.parts)
