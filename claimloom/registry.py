"""Registry of reports, jobs and catch-up streams that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimloom.jobs import (
    csv_files,
    dashboard_model,
    policy_history,
    reporting,
    table_merges,
    training,
)
from claimloom.plans import (
    analyses,
    dashboard,
    outliers,
    previews,
    quality,
    risk,
    rule_search,
    runs,
)
from claimloom.streaming import catch_up

_MODULES = (catch_up,)


def discover_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``_MODULES`` whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
