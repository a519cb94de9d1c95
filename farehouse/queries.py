"""Built-in query registry. Each query takes a SparkSession and a raw data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from farehouse.bronze import queries as bronze
from farehouse.estimates import queries as estimates
from farehouse.gold import queries as gold
from farehouse.landing import queries as landing
from farehouse.models import queries as models
from farehouse.network import queries as network
from farehouse.plans import queries as plans
from farehouse.quality import queries as quality
from farehouse.reports import queries as reports
from farehouse.silver import queries as silver
from farehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_builtin_queries() -> dict[str, Query]:
    """Return the queries from every package, in pipeline order."""
    return get_public_functions(
        landing,
        bronze,
        silver,
        gold,
        plans,
        quality,
        reports,
        network,
        estimates,
        streaming,
        models,
    )
