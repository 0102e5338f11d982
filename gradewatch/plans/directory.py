"""Lookup of all predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradewatch.plans import (
    dashboard,
    evaluation,
    features,
    marks,
    monitoring,
    registry,
    scoring,
    store,
    streams,
    training,
    uploads,
    what_if,
)

_MODULES = (
    marks,
    store,
    dashboard,
    features,
    training,
    evaluation,
    registry,
    monitoring,
    uploads,
    scoring,
    what_if,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
