"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(col: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression.

    Catalyst inlines an aliased expression into every filter that it pushes down, but stops at a generator.
    """
    return F.explode(F.array(col))


def ascending_nulls_last(col: ColumnOrName) -> Column:
    """Build a sort key for ``min`` and ``min_by`` that orders nulls last."""
    return F.struct(column(col).isNull().alias("missing"), column(col).alias("value"))
