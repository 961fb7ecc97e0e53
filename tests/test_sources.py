"""Source helpers that need no external system to check."""

import pytest

from tidemark.sources.jdbc import read_jdbc_table


def test_partitioned_jdbc_read_needs_bounds(spark):
    # A made-up address: the call must fail on its arguments, before connecting.
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none://localhost/db", "quotes", partition_column="quote_id")
