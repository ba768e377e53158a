"""Test that a table is broadcast only when its measured size is within the limits."""

import pytest

from wakelens.operators.joins import broadcast_if_small

LONG_STRING_EXPR = "repeat('x', 2000)"


@pytest.mark.parametrize(
    ("n_rows", "value", "is_broadcast"),
    [
        (0, LONG_STRING_EXPR, True),
        (
            10,
            "named_struct('a.b', array('x', NULL), 'c', string(NULL), 'd', cast(NULL AS array<int>))",
            True,
        ),
        (21, "id", False),
        (10, LONG_STRING_EXPR, False),
        (10, f"named_struct('inner', array(binary({LONG_STRING_EXPR})))", False),
        (10, f"map(1, {LONG_STRING_EXPR})", False),
    ],
)
def test_broadcast_respects_row_and_byte_limits(
    spark, capsys, n_rows, value, is_broadcast
):
    lookup_df = broadcast_if_small(
        spark.range(n_rows).selectExpr("id", f"{value} AS value"),
        max_rows=20,
        max_bytes=10_000,
    )
    joined_df = spark.range(100).join(lookup_df, "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == n_rows
