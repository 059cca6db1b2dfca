"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from hourlake.plans import audits, ingestion, models, reports, upkeep


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


PLANS = collect_public_functions(ingestion, upkeep, audits, reports, models)
