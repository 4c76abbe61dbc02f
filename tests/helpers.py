"""Test helpers for building small DataFrames and comparing results."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from kith.runtime.session import create_small_dataframe


def make_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, "src bigint, dst bigint, w bigint")


def make_labels_df(spark, labels):
    return create_small_dataframe(spark, labels.items(), "vid bigint, community bigint")


def read_table_rows(data_dir, name, columns=None):
    return _to_tuples(pq.read_table(f"{data_dir}/{name}.parquet", columns=columns))


def read_edge_rows(data_dir):
    return [
        (a, b, 1 if w is None else w)
        for a, b, w in read_table_rows(data_dir, "graph_edges")
    ]


def read_label_map(data_dir):
    states = read_table_rows(data_dir, "vertex_states")
    return {vid: vid if label is None else label for vid, label, _ in states}


def collect_rows(df):
    """Collect a DataFrame as tuples, with timestamps as naive UTC datetimes."""
    return _to_tuples(df.toArrow())


def _to_tuples(table):
    return [
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in table.to_pylist()
    ]


def assert_rows(df, expected):
    """Assert that rows match in any order, with a small tolerance for floats only."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(collect_rows(df), key=sort_key)
    expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=sort_key)
    ]
    assert actual == expected


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.execute(sql)


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def write_edge_list(path, edges, delimiter="\t"):
    path.write_text("".join(delimiter.join(map(str, edge)) + "\n" for edge in edges))
    return str(path)


def read_text_lines(folder):
    return sorted(
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    )


def get_latest_output_folder(spark, query_name):
    """Return the output folder of a query's most recent run."""
    folders = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"{query_name}-*")
    return max(folders, key=lambda folder: folder.stat().st_mtime)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
