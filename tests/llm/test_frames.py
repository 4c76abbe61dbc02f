"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate

from pyspark.sql import functions as F

from kith.llm.expressions import prefix_scan
from kith.llm.frames import with_running_total
from kith.runtime.session import create_small_dataframe
from kith.runtime.settings import overridden
from tests.helpers import assert_rows, collect_rows


def test_prefix_scan_sums_arrays_of_varying_length(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = create_small_dataframe(
        spark, [(array,) for array in arrays], "numbers array<bigint>"
    )
    prefix_sums = df.select(prefix_scan(F.col("numbers"), lambda a, b: a + b))
    assert_rows(prefix_sums, [(list(accumulate(array)),) for array in arrays])


def test_running_total_distributes_skewed_key_and_is_independent_of_partition_count(
    spark,
):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) AS team", "id % 5 AS n"
    )

    def collect_running_totals(num_partitions):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with overridden(spark, settings):
            totals_df = with_running_total(
                skewed_df, "team", ["id"], F.col("n"), "before"
            )
            return sorted(
                collect_rows(
                    totals_df.select(
                        "team", "before", "n", "id", F.spark_partition_id()
                    )
                )
            )

    coarse_rows = collect_running_totals("2")
    fine_rows = collect_running_totals("24")
    assert [row[:-1] for row in coarse_rows] == [row[:-1] for row in fine_rows]
    _, offsets, sizes, _, partition_ids = zip(
        *(row for row in fine_rows if row[0] == 0), strict=True
    )
    assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
    assert len(set(partition_ids)) > 12
