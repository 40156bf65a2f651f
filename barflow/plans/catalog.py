"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barflow.plans import (
    bars,
    drift,
    evaluation,
    features,
    governance,
    quality,
    streams,
    training,
)

_QUERY_MODULES = (
    bars,
    quality,
    features,
    drift,
    evaluation,
    governance,
    training,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
