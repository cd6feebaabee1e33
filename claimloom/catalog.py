"""Registry of built-in queries. Each query is a function that takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimloom.finance import queries as finance
from claimloom.incremental import queries as incremental
from claimloom.jobs import queries as jobs
from claimloom.models import queries as models
from claimloom.plans import queries as plans
from claimloom.portfolio import queries as portfolio
from claimloom.quality import queries as quality
from claimloom.workflow import queries as workflow


def collect_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    return collect_queries(
        plans, jobs, incremental, quality, workflow, portfolio, finance, models
    )
