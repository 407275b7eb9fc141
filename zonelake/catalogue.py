"""Registry of the queries that run against a data directory, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "plans.queries",
    "streaming.queries",
    "accidents.queries",
    "holidays.queries",
    "shop.queries",
    "demand.queries",
    "models.queries",
    "steps.files",
    "steps.cleaning",
    "steps.panels",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    modules = [importlib.import_module(f"zonelake.{name}") for name in QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
