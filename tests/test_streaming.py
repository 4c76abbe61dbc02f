"""Streaming results must match the batch results, regardless of micro-batching or restarts."""

from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kith.queries import updates
from kith.runtime.settings import overridden
from kith.sources import keyed_table
from kith.sources.tables import read_labels, stream_table
from kith.streaming.community_watch import (
    CommunityTraffic,
    DailyModularity,
    NewcomerAssignment,
)
from kith.streaming.edge_tables import (
    EdgeIngest,
    LiveEdges,
    WeightedDegrees,
    stream_lines,
)
from tests.awkward_tables import CHANGE_COLUMNS, write_table
from tests.helpers import assert_matches_sql, assert_rows


@pytest.fixture(autouse=True)
def few_state_partitions_far_from_utc(spark):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a function that, given n, fails the batch after n more table writes complete."""

    def inject_failure(fail_after_writes):
        original_materialize = keyed_table.materialize
        write_counter = count(1)

        def write_then_crash(*args):
            original_materialize(*args)
            if next(write_counter) == fail_after_writes:
                raise OSError("a crash made up for the test")

        monkeypatch.setattr(keyed_table, "materialize", write_then_crash)

    return inject_failure


@pytest.mark.parametrize(
    ("job_class", "needs_labels", "sql"),
    [
        pytest.param(LiveEdges, False, updates.STREAM_LIVE_EDGES_SQL, id="edges"),
        pytest.param(
            WeightedDegrees, False, updates.STREAM_WEIGHTED_DEGREE_SQL, id="degrees"
        ),
        pytest.param(
            CommunityTraffic, True, updates.STREAM_COMMUNITY_TRAFFIC_SQL, id="traffic"
        ),
        pytest.param(
            DailyModularity, True, updates.STREAM_MODULARITY_SQL, id="modularity"
        ),
        pytest.param(
            NewcomerAssignment, True, updates.STREAM_NEWCOMER_ASSIGNMENT_SQL, id="new"
        ),
    ],
)
def test_stream_matches_batch_after_late_data_and_restart(
    spark, awkward_dir, tmp_path, crash_after_write, job_class, needs_labels, sql
):
    edge_changes = pq.read_table(f"{awkward_dir}/edge_changes.parquet")
    input_dir = tmp_path / "edge_changes.parquet"
    input_dir.mkdir()
    labels = [read_labels(spark, awkward_dir)] if needs_labels else []

    def run_job():
        job = job_class(spark, str(tmp_path / "job"), *labels)
        return job.catch_up(
            stream_table(spark, str(tmp_path), "edge_changes", files_per_batch=1)
        )

    pq.write_table(edge_changes[:150], input_dir / "first.parquet")
    run_job()
    pq.write_table(edge_changes[150:300], input_dir / "second.parquet")
    pq.write_table(edge_changes[300:], input_dir / "third.parquet")
    crash_after_write(2 if job_class is LiveEdges else 1)
    with pytest.raises(StreamingQueryException, match="made up"):
        run_job()
    assert_matches_sql(run_job().drop("last_changed_at"), sql, awkward_dir)


def test_edge_files_are_ingested_exactly_once(spark, tmp_path, crash_after_write):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_ingest_job():
        job = EdgeIngest(spark, str(tmp_path / "job"))
        job.catch_up(stream_lines(spark, str(input_dir)))
        return job

    # The malformed lines are synthetic test data.
    (input_dir / "a.txt").write_text("1\t2\n1\t2\n2\t1\t5\noops\noops\n")
    run_ingest_job()
    (input_dir / "b.txt").write_text("+01\t2\t-2\n3\t3\n4\tx\n")
    crash_after_write(1)
    with pytest.raises(StreamingQueryException, match="made up"):
        run_ingest_job()
    job = run_ingest_job()
    assert_rows(job.result(), [(1, 2, 0, 3), (2, 1, 5, 1), (3, 3, 1, 1)])
    assert_rows(
        job.quarantined().drop("file_name"),
        [
            ("field_count", "invalid input line: oops", 2),
            ("number", "invalid input line: 4\tx", 1),
        ],
    )


def test_redelivery_window_bounds_deduplication_state(spark, tmp_path):
    def make_add_event(day):
        timestamp = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day)
        return (day, 1, 2, "add", 1, timestamp, timestamp)

    input_dir = tmp_path / "edge_changes.parquet"
    input_dir.mkdir()
    job = WeightedDegrees(spark, str(tmp_path / "job"), redelivered_within="2 days")
    for name, days in (("first", [0, 1, 1, 2, 10]), ("second", [10, 0, 11])):
        write_table(
            input_dir, name, CHANGE_COLUMNS, [make_add_event(day) for day in days]
        )
        query = job.start(stream_table(spark, str(tmp_path), "edge_changes"))
        query.awaitTermination()
    assert_rows(job.result().select("vid", "degree"), [(1, 5), (2, 5)])
    state_rows = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_rows["dedupeWithinWatermark"] == 2
