"""Tests for the CLI commands, run in the shared test SparkSession."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kith.cli import main
from kith.queries import catalog
from kith.queries.updates import STREAM_WEIGHTED_DEGREE_SQL
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    read_text_lines,
    write_edge_list,
)

TWO_TRIANGLES = [(1, 2, 1), (2, 3, 1), (1, 3, 1), (11, 12, 1), (12, 13, 1), (11, 13, 1)]

pytestmark = pytest.mark.usefixtures("spark")


def test_detect_writes_text_levels_and_prints_summary(tmp_path, capsys):
    input_path = write_edge_list(tmp_path / "edges.txt", TWO_TRIANGLES)
    output_dir = tmp_path / "out"
    assert main(["detect", input_path, str(output_dir)]) == 0
    assert capsys.readouterr().out.endswith(
        "Communities: 2\nVertices: 6\nEdges: 6\nDensity: 0.4\n"
    )
    expected_first_line = "(1,{community:2,SigmaTotal:6,internalWeight:0,nodeWeight:2})"
    assert read_text_lines(output_dir / "vertices.0")[0] == expected_first_line
    assert read_text_lines(output_dir / "compact.modularity.0") == ["(0,0.5)"]

    assert main(["detect", input_path, str(output_dir)]) == 1
    assert "refusing to overwrite" in capsys.readouterr().err


def test_load_then_levels_then_resume(spark, tmp_path):
    input_path = write_edge_list(tmp_path / "edges.txt", TWO_TRIANGLES, ";")
    assert (
        main(["load", input_path, f"{tmp_path}/graph", "--divider", ";", "--strict"])
        == 0
    )
    levels_args = ["levels", f"{tmp_path}/graph/edges", f"{tmp_path}/run"]
    assert main(levels_args) == 0
    assert main([*levels_args, "--resume", "--advance", "2"]) == 1
    assert main([*levels_args, "--resume", "--memberships", f"{tmp_path}/members"]) == 0
    memberships = spark.read.parquet(f"{tmp_path}/members").select("vid", "community")
    assert_rows(memberships, [(1, 2), (2, 2), (3, 2), (11, 12), (12, 12), (13, 12)])


def test_ingest_exports_merged_edges(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_edge_list(tmp_path / "in/edges.txt", [(1, 2, 3), (1, 2, 4)])
    assert (
        main(
            [
                "ingest",
                f"{tmp_path}/in",
                f"{tmp_path}/job",
                "--export",
                f"{tmp_path}/all",
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/all"), [(1, 2, 7, 2)])


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    assert (
        main(["query", "graph_summary", awkward_dir, "--output", f"{tmp_path}/summary"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/summary").count() == 1
    assert main(["query", "graph_summary", awkward_dir, "--folder", str(tmp_path)]) == 1


def test_builtin_streaming_query_resumes_from_checkpoint_after_process_exit(
    spark, awkward_dir, tmp_path
):
    edge_changes = pq.read_table(f"{awkward_dir}/edge_changes.parquet")
    input_dir = tmp_path / "edge_changes.parquet"
    input_dir.mkdir()
    query_args = [
        "query",
        "stream_weighted_degree",
        str(tmp_path),
        "--folder",
        f"{tmp_path}/job",
    ]

    pq.write_table(edge_changes[:200], input_dir / "first.parquet")
    subprocess.run(
        [sys.executable, "-m", "kith", "--master", "local[2]", *query_args],
        cwd=Path(__file__).parents[1],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "-c spark.sql.shuffle.partitions=2 pyspark-shell"},
        check=True,
        timeout=300,
    )
    # Empty the first file so that its rows can only come from the job's persisted state.
    pq.write_table(edge_changes[:0], input_dir / "first.parquet")
    pq.write_table(edge_changes[200:], input_dir / "second.parquet")
    assert main([*query_args, "--output", f"{tmp_path}/degrees"]) == 0
    degrees = spark.read.parquet(f"{tmp_path}/degrees")
    assert_matches_sql(degrees, STREAM_WEIGHTED_DEGREE_SQL, awkward_dir)
