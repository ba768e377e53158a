"""Pack a (lat, lon) pair of 32-bit floats into one sortable 64-bit integer.

``min`` and ``max`` of the packed value select the same report as ordering by lat, then lon. Unlike ``min`` and
``max`` of a struct, they run as code-generated hash aggregates, which avoids two sorts of the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark cannot bit-cast a float, so a coordinate is stored as its signed logarithm, relative to the smallest
# float. With more than 2**24 steps per unit, every float maps to a distinct integer and round-trips exactly, and
# 180 degrees still fits in 31 bits.
_SMALLEST_FLOAT = "1e-45"
_STEPS_PER_UNIT = "1.9e7"


def pack_position() -> Column:
    """Pack the float columns ``lat`` and ``lon`` into one bigint. Both must be in range."""
    return F.expr(
        f"shiftleft({_encode_coordinate('lat')}, 32) + {_encode_coordinate('lon')} + {2**31}"
    )


def unpack_position(packed_col: str, prefix: str = "") -> dict[str, Column]:
    """Unpack a position into ``<prefix>lat`` and ``<prefix>lon`` expressions for ``withColumns``."""
    return {
        f"{prefix}lat": _decode_coordinate(f"shiftright({packed_col}, 32)"),
        f"{prefix}lon": _decode_coordinate(f"({packed_col} & {2**32 - 1}) - {2**31}"),
    }


def _encode_coordinate(degrees: str) -> str:
    return f"bigint(rint(signum({degrees}) * ln(1 + abs({degrees}) / {_SMALLEST_FLOAT}) * {_STEPS_PER_UNIT}))"


def _decode_coordinate(encoded: str) -> Column:
    return F.expr(
        f"float(signum({encoded}) * (exp(abs({encoded}) / {_STEPS_PER_UNIT}) - 1) * {_SMALLEST_FLOAT})"
    )
