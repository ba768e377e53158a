"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakelens.queries import (
    csv_feed,
    image_folders,
    learning,
    rasters,
    specimens,
    streams,
    tracks,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        csv_feed,
        tracks,
        image_folders,
        rasters,
        specimens,
        streams,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
