"""Run metadata (id, date and start time) and concurrent execution of independent steps."""

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from assaylake.sources.tables import validate_batch_name

Result = TypeVar("Result")

_SOURCE_SEPARATOR = "+"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)


@dataclass(frozen=True)
class Run:
    """A single run of a job. Rerunning a job with the same id is idempotent."""

    id: str
    date: dt.date = field(default_factory=lambda: _now().date())
    started_at: dt.datetime = field(default_factory=_now)

    def __post_init__(self) -> None:
        if _SOURCE_SEPARATOR in validate_batch_name(self.id):
            raise ValueError(f"a run id cannot contain {_SOURCE_SEPARATOR!r}")

    def batch(self, source: str) -> str:
        """Return the name of the batch this run loads from `source`."""
        return f"{self.id}{_SOURCE_SEPARATOR}{source}"

    def that_loaded(self, batch: str) -> Self:
        """Return a run with the id parsed from the batch name, keeping this run's date and start time."""
        return replace(self, id=batch.partition(_SOURCE_SEPARATOR)[0])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so one step's straggler tasks don't leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
