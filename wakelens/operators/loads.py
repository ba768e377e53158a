"""Deduplication for raster tables in which a file can be loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_loads(loads: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``image_id``, ``loaded_at`` and ``extra_cols`` of the latest load for each ``file_name``.

    Ties on ``loaded_at`` go to the highest ``image_id``. The result includes a ``loads`` count per file name and
    can be passed back in with new loads for incremental aggregation.
    """
    latest = F.max_by(
        F.struct("image_id", "loaded_at", *extra_cols),
        F.struct("loaded_at", "image_id"),
    )
    load_count = F.sum("loads") if "loads" in loads.columns else F.count("*")
    per_file = loads.groupBy("file_name").agg(
        latest.alias("latest"), load_count.alias("loads")
    )
    return per_file.select("file_name", "latest.*", "loads")
