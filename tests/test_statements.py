"""Check each query that has a SQL equivalent against its reference statement, using edge-case data."""

import pytest

from tests.comparing import assert_same_rows, run_reference_query
from wakelens.queries.catalogue import QUERIES
from wakelens.queries.sql import list_statement_names


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, odd_dir, many_partitions, name):
    expected = run_reference_query(name, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)
