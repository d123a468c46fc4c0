"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.queries import (
    jobs,
    learning,
    reports,
    scoring,
    steps,
    streams,
    text,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

CATALOG: dict[str, Query] = {
    name: member
    for module in (jobs, text, scoring, reports, trends, streams, learning, steps)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
