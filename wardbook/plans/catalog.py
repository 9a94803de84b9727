"""Registry of all named queries, used by the CLI."""

from __future__ import annotations

from inspect import getmembers, isfunction

from wardbook.plans import analyses, loads, models, quality, reports, streams, tables
from wardbook.plans.query import Query

QUERIES: dict[str, Query] = {
    name: function
    for module in (loads, quality, tables, reports, analyses, models, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
