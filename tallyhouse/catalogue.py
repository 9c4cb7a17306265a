"""Registry of the named queries that can be run on a folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.analytics import queries as analytics
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``queries`` functions by name. Each takes a session and a folder; some also take ``as_of``."""
    return {
        name: function
        for module in (analytics, models, quality, plans)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
