"""Registry of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from swipelake.plans import (
    analytics,
    card_streams,
    duplicates,
    estimates,
    fraud,
    gold,
    ingestion,
    late_data,
    learning,
    merchant_data,
    quality,
    reconciliation,
    recovery,
    reporting,
    silver,
    traffic,
    transport,
)

_MODULES = (
    ingestion,
    silver,
    gold,
    reconciliation,
    recovery,
    quality,
    duplicates,
    late_data,
    transport,
    reporting,
    analytics,
    merchant_data,
    fraud,
    card_streams,
    estimates,
    learning,
    traffic,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
