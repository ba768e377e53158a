"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task, and a single hot key can account for a third of a feed. These
functions split each group into slices that are contiguous in sort order. Windows run per slice, and only a few
boundary rows from each slice go through a second, small window that combines results across slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakelens.functions.columns import ColumnOrName
from wakelens.operators.joins import null_safe_join
from wakelens.scratch import materialise

SLICE = "_slice"

Neighbours = Mapping[str, tuple[str, int]]


def neighbour_parts(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: str,
    order: str,
    neighbours: Neighbours,
) -> tuple[DataFrame, DataFrame]:
    """Add values from neighbouring rows, equivalent to ``lag`` and ``lead`` over the whole group.

    ``neighbours`` maps each new column to a source column and an offset, where -1 is the previous row. ``order``
    must be unique and non-null within a group, and ``slice_by`` must be non-decreasing in that order.

    Returns the interior rows (all neighbours in the same slice), still partitioned by slice, and the boundary rows.
    """
    offsets = [0, *(offset for _, offset in neighbours.values())]
    max_lag, max_lead = -min(offsets), max(offsets)
    slice_window = Window.partitionBy(*keys, slice_by).orderBy(order)
    group_window = Window.partitionBy(*keys).orderBy(order)

    def has_neighbours(before: int, after: int) -> Column:
        return (
            _lead_or_lag(order, -before, slice_window).isNotNull()
            & _lead_or_lag(order, after, slice_window).isNotNull()
        )

    def build_neighbour_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: _lead_or_lag(source, offset, window)
            for name, (source, offset) in neighbours.items()
        }

    interior = df.withColumns(
        {
            **build_neighbour_cols(slice_window),
            "_inside": has_neighbours(max_lag, max_lead),
        }
    ).filter("_inside")
    flagged = df.withColumns(
        {
            "_inside": has_neighbours(max_lag, max_lead),
            "_edge": ~has_neighbours(max_lag + max_lead, max_lag + max_lead),
        }
    )
    boundary = (
        flagged.filter("_edge")
        .withColumns(build_neighbour_cols(group_window))
        .filter("NOT _inside")
    )
    return interior.drop("_inside"), boundary.drop("_inside", "_edge")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: str,
    order: str,
    neighbours: Neighbours,
) -> DataFrame:
    """Return the union of the interior and boundary rows from ``neighbour_parts``."""
    interior, boundary = neighbour_parts(df, keys, slice_by, order, neighbours)
    return interior.unionByName(boundary)


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows into similar-sized slices, regardless of skew, and add the ``SLICE`` column.

    The source partition ID breaks ties between identical rows, so even heavily duplicated rows are spread out.
    Range boundaries are sampled; the checkpoint ensures that all downstream readers see the same ones.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *keys, *order, "_origin"
    )
    return materialise(
        partitioned.drop("_origin").withColumn(SLICE, F.spark_partition_id())
    )


def with_running_sum(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the per-group running sum of a non-null ``value`` to the output of ``with_range_slices``."""
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = _slice_prefix_sums(sliced, keys, value)
    summed = null_safe_join(
        sliced.withColumn(output_col, F.sum(value).over(running_window)),
        prefix_sums,
        [*keys, SLICE],
        "left",
    )
    return summed.withColumn(
        output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0))
    ).drop("_carried")


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Number all rows from 1 in the given order, without shuffling them into a single partition."""
    return with_running_sum(
        with_range_slices(df, [], order), [], order, output_col, F.lit(1)
    ).drop(SLICE)


def _slice_prefix_sums(
    sliced: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return ``_carried``, the sum over a group's preceding slices, for each slice after the group's first.

    Only the first group in a range can have started in an earlier range. The result therefore has at most one row
    per shuffle partition and is safe to broadcast.
    """
    slice_totals = sliced.groupBy(*keys, SLICE).agg(F.sum(value).alias("_carried"))
    # With no keys, the always-true expression avoids Spark's unpartitioned window warning for this tiny window.
    preceding_window = (
        Window.partitionBy(*keys, F.col(SLICE) >= 0)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.broadcast(
        slice_totals.withColumn(
            "_carried", F.sum("_carried").over(preceding_window)
        ).filter("_carried IS NOT NULL")
    )


def _lead_or_lag(col_name: str, offset: int, window: WindowSpec) -> Column:
    if offset == 0:
        return F.col(col_name)
    return (F.lead(col_name, offset) if offset > 0 else F.lag(col_name, -offset)).over(
        window
    )
