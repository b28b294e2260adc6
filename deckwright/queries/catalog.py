"""Registry of all entry points by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from deckwright.queries import (
    card_load,
    decks,
    discovery,
    enrichment,
    estimates,
    learned,
    models,
    quality,
    questions,
    stored_marts,
    streams,
)

_QUERY_MODULES = (
    card_load,
    enrichment,
    models,
    questions,
    stored_marts,
    quality,
    decks,
    discovery,
    estimates,
    learned,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }
