"""Several lasting streams in one session, watched and stopped together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources import fs

STOP_REQUESTS = "stop_requests"


def request_stop(spark: SparkSession, output: str, name: str) -> None:
    """Ask the live jobs that write to ``output`` to stop; ``name`` tells this request from earlier ones."""
    fs.write_names(spark, f"{output}/{STOP_REQUESTS}/{name}", [])


def stop_requests(spark: SparkSession, output: str) -> set[str]:
    return set(fs.list_visible_names(spark, f"{output}/{STOP_REQUESTS}"))


def watch(queries: list[StreamingQuery], stopped: Callable[[], bool], tick: Callable[[], None], seconds: float) -> None:
    """Wait until all streams have ended or ``stopped()``, and call ``tick()`` about every ``seconds`` meanwhile.

    If one stream or ``tick`` fails, the others are stopped and the error is raised.
    """
    try:
        while active := [q for q in queries if q.isActive]:
            if stopped():
                break
            active[0].awaitTermination(seconds)
            _raise_failures(queries)
            tick()
        _raise_failures(queries)
    finally:
        for q in queries:
            q.stop()


def _raise_failures(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if (error := q.exception()) is not None:
            raise error
