"""Helpers for null-safe joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wakelens.scratch import materialise

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20

_SLOT_BYTES = 8


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Like ``left.join(right, keys, how)`` for inner and left-sided joins, except that null keys match."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_key_aliases), conditions, how).drop(
        *right_key_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its row count and estimated size are within the limits.

    Adaptive query execution (AQE) would learn the size only after starting to shuffle the large side of the join.
    A DataFrame over either limit gets a sort-merge join hint instead, leaving AQE to split skewed partitions.
    """
    df = materialise(df)
    struct_df = df.select(F.struct("*").alias("row"))
    n_rows, n_bytes = struct_df.agg(
        F.count("*"), F.sum(_estimate_size_bytes(F.col("row"), df.schema))
    ).first()
    return (
        F.broadcast(df)
        if n_rows <= max_rows and (n_bytes or 0) <= max_bytes
        else df.hint("merge")
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes within a row: a fixed-width slot plus any variable-length data."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    match data_type:
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case ArrayType():
            return F.coalesce(
                F.aggregate(
                    value,
                    slot_bytes,
                    lambda acc, item: acc
                    + _estimate_size_bytes(item, data_type.elementType),
                ),
                slot_bytes,
            )
        case MapType():
            keys_type = ArrayType(data_type.keyType)
            values_type = ArrayType(data_type.valueType)
            return _estimate_size_bytes(
                F.map_keys(value), keys_type
            ) + _estimate_size_bytes(F.map_values(value), values_type)
        case StringType() | BinaryType():
            return slot_bytes + F.zeroifnull(F.octet_length(value))
        case _:
            return slot_bytes
