"""Column expressions for file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakelens.functions.columns import ColumnOrName


def file_name_from_uri(uri: ColumnOrName) -> Column:
    """Extract the decoded file name from a percent-encoded URI, as reported by Spark's file sources."""
    name = F.substring_index(uri, "/", -1)
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
