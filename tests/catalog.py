"""Registry of the library's built-in queries."""

from __future__ import annotations

import inspect

from tallyhouse.analytics import queries as analytics
from tallyhouse.controls import queries as controls
from tallyhouse.definitions import SqlDefinitions
from tallyhouse.marts import queries as marts
from tallyhouse.plans import queries as jobs
from tallyhouse.sources import queries as sources

DEFINITIONS = SqlDefinitions()

QUERIES = {
    name: function
    for module in (sources, jobs, marts, controls, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
