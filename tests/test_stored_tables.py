"""Tests for tables that are updated incrementally in batches."""

import pytest

from kith.queries.updates import EDGE_CHANGES_MERGE_SQL
from kith.runtime import files
from kith.runtime.session import create_small_dataframe
from kith.runtime.settings import overridden
from kith.sources.edge_store import EdgeStore
from kith.sources.keyed_table import SumTable, UpsertTable
from kith.sources.membership_store import MembershipStore
from kith.sources.tables import read_edges, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_labels_df,
    read_table_rows,
)

SCHEMA = "vid bigint, amount bigint"


def make_amounts_df(spark, *rows):
    return create_small_dataframe(spark, rows, SCHEMA)


def test_upserts_and_deletes_across_snapshots(spark, tmp_path):
    def open_table():
        return UpsertTable(
            spark, str(tmp_path), SCHEMA, ["vid"], batches_per_snapshot=2
        )

    assert_rows(open_table().read(), [])
    expected = {}
    batches = [{1: 1, 2: 2, 9: None}, {2: None, 3: 3}, {2: 20, 3: 30}, {1: None}]
    for batch_id, changes in enumerate(batches):
        batch_df = make_amounts_df(spark, *changes.items())
        open_table().upsert(f"batch-{batch_id}", batch_df, deleted="amount IS NULL")
        expected = {
            vid: amount for vid, amount in (expected | changes).items() if amount
        }
        assert_rows(open_table().read(), expected.items())
    keys_df = make_amounts_df(spark, (1, 0), (2, 0), (2, 0)).select("vid")
    assert_rows(open_table().rows_for(keys_df), [(2, 20)])
    assert len(open_table().superseded()) == 3


def test_sum_table_applies_each_batch_exactly_once(spark, tmp_path):
    table = SumTable(spark, str(tmp_path), SCHEMA, ["vid"], batches_per_snapshot=2)
    for batch in ("a", "b", "b", "c", "a", "d"):
        table.add(batch, make_amounts_df(spark, (1, 1), (1, 2), (2, -1)))
    assert_rows(table.read(), [(1, 12), (2, -4)])


def test_key_lookup_bytes_read_do_not_scale_with_table_size(spark, tmp_path):
    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    lookup_bytes = []
    for row_count in (200_000, 2_000_000):
        table = SumTable(spark, str(tmp_path / str(row_count)), SCHEMA, ["vid"])
        table.add(
            "load",
            spark.range(row_count).selectExpr("xxhash64(id) AS vid", "id AS amount"),
        )
        keys_df = spark.range(5).selectExpr("xxhash64(id) AS vid")
        # Hadoop does not count the bytes of vectored reads.
        with overridden(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            bytes_before = get_bytes_read()
            assert_rows(
                table.rows_for(keys_df).select("amount"), [(n,) for n in range(5)]
            )
        lookup_bytes.append(get_bytes_read() - bytes_before)
    assert lookup_bytes[1] < 1.5 * lookup_bytes[0]
    assert 0 < lookup_bytes[1] < files.size(spark, str(tmp_path / "2000000")) / 25


def test_small_batches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    initial_df = spark.range(50_000).selectExpr("id AS vid", "id AS amount")
    sum_table, upsert_table = (
        table_cls(
            spark,
            str(tmp_path / table_cls.__name__),
            SCHEMA,
            ["vid"],
            batches_per_snapshot=2,
        )
        for table_cls in (SumTable, UpsertTable)
    )
    for batch_id, changes in enumerate(
        [[(1, 10), (2, None)], [(1, 20)], [(3, 30)]], start=1
    ):
        for name, batch_df in (
            ("load", initial_df),
            (f"batch-{batch_id}", make_amounts_df(spark, *changes)),
        ):
            sum_table.add(name, batch_df)
            upsert_table.upsert(name, batch_df, deleted="amount IS NULL")
    keys_df = initial_df.filter("vid < 4").select("vid")
    assert_rows(sum_table.rows_for(keys_df), [(0, 0), (1, 31), (2, 2), (3, 33)])
    assert_rows(upsert_table.rows_for(keys_df), [(0, 0), (1, 20), (3, 30)])
    assert len(list(tmp_path.glob("*/*.snapshot.*"))) == 2


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    def open_table():
        return SumTable(spark, str(tmp_path), SCHEMA, ["vid"])

    open_table().add("a", make_amounts_df(spark, (1, 1)))
    open_table().add("b", make_amounts_df(spark, (1, 10)))
    (success_marker,) = tmp_path.glob("*.b.*/_SUCCESS")
    success_marker.unlink()
    assert_rows(open_table().read(), [(1, 1)])
    open_table().add("b", make_amounts_df(spark, (1, 10)))
    assert_rows(open_table().read(), [(1, 11)])


def test_rejects_path_unsafe_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        SumTable(spark, str(tmp_path), SCHEMA, ["vid"]).add(
            "../a", make_amounts_df(spark)
        )


def test_edge_store_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    store = EdgeStore(spark, str(tmp_path))
    changes_df = read_table(spark, awkward_dir, "edge_changes")
    store.load(read_edges(spark, awkward_dir))
    store.apply("late", changes_df.filter("change_id >= 0"))
    store.apply("early", changes_df.filter("change_id < 0"))
    assert_matches_sql(
        store.edges().drop("live_since"), EDGE_CHANGES_MERGE_SQL, awkward_dir
    )
    store.apply("again", changes_df)
    assert_matches_sql(
        store.edges().drop("live_since"), EDGE_CHANGES_MERGE_SQL, awkward_dir
    )

    changes = read_table_rows(awkward_dir, "edge_changes", ["change_id", "src", "dst"])
    incomplete = {change for change in changes if None in change}
    assert incomplete
    assert_rows(store.quarantined().select("change_id", "src", "dst"), incomplete)


def test_publishing_labels_is_idempotent(spark, tmp_path):
    store = MembershipStore(spark, str(tmp_path))
    store.publish("past", make_labels_df(spark, {1: 1, 2: None, 3: 3}))
    update = make_labels_df(spark, {2: 1, 3: 3, 4: 3})
    store.publish("update", update)
    report = store.publish("repeat", update).select("vid", "action")
    assert_rows(
        report, [(1, "kept"), (2, "unchanged"), (3, "unchanged"), (4, "unchanged")]
    )
    assert_rows(store.read(), [(1, 1), (2, 1), (3, 3), (4, 3)])
