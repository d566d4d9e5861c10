"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seriesflow.queries import (
    diagnostics,
    features,
    forecasting,
    issued,
    jobs,
    loading,
    merging,
    selection,
    stored_models,
    streams,
    summaries,
    training,
)

QUERY_MODULES = (
    jobs,
    loading,
    merging,
    features,
    summaries,
    training,
    selection,
    forecasting,
    stored_models,
    issued,
    diagnostics,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
