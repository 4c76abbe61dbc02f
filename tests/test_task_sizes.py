"""Jobs over narrow rows size tasks by row count, regardless of the session's partition count."""

from kith.operators import compaction
from kith.plans import cores
from kith.runtime.settings import PARTITION_ROWS, overridden

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FEW_LARGE_TASKS = {SHUFFLE_PARTITIONS: "1", PARTITION_ROWS: "2000"}


def make_ring_edges(spark):
    return spark.range(4000).selectExpr(
        "id AS src", "(id + 1) % 4000 AS dst", "1L AS w"
    )


def track_task_sizes_on_save(spark, monkeypatch, module):
    sizes, materialize = set(), module.materialize

    def materialize_spy(*args):
        sizes.add(
            (
                spark.conf.get(SHUFFLE_PARTITIONS),
                spark.conf.get("spark.sql.files.maxPartitionBytes"),
            )
        )
        return materialize(*args)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return sizes


def test_k_core_limits_rows_per_task(spark, monkeypatch):
    sizes = track_task_sizes_on_save(spark, monkeypatch, cores)
    with overridden(spark, FEW_LARGE_TASKS):
        assert (
            cores.find_k_core(make_ring_edges(spark), 2).filter("in_core").count()
            == 4000
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "1"
    assert sizes == {("4", "16000")}


def test_compaction_limits_rows_per_task(spark, monkeypatch, tmp_path):
    sizes = track_task_sizes_on_save(spark, monkeypatch, compaction)
    with overridden(spark, FEW_LARGE_TASKS):
        vertices = compaction.label_leaves(make_ring_edges(spark))
        _, collapsed = compaction.write_collapsed(
            make_ring_edges(spark), vertices, str(tmp_path)
        )
    assert collapsed.count() == 4000
    assert sizes == {("4", "16000")}
