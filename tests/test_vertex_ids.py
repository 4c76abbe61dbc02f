"""Tests for assigning surrogate IDs to vertices identified by natural keys."""

import pytest
from pyspark.sql import functions as F
from kith.operators.ranking import with_global_index
from kith.runtime.session import create_small_dataframe
from kith.runtime.settings import overridden
from tests.helpers import assert_rows

PAIRS = [("bo", "a"), ("a", "cyd"), ("cyd", "cyd")]


@pytest.fixture
def edges(spark):
    return create_small_dataframe(spark, PAIRS, "src_key string, dst_key string")


def test_global_index_is_contiguous_across_partitions(spark):
    df = spark.range(500).selectExpr("id * 7 % 500 AS key")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_global_index(df, [F.desc("key")], "serial")
    assert_rows(indexed_df, [(key, 499 - key) for key in range(500)])
