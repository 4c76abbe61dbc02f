"""Tests for text edge lists, text levels and the end-to-end job. Malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from kith.errors import GraphWeightError, InvalidLineError
from kith.plans.text_job import detect_from_text
from kith.runtime.session import create_small_dataframe
from kith.runtime.settings import overridden
from kith.sources.edge_lists import (
    EdgeListFormat,
    import_edges,
    parse_lines,
    read_lines,
)
from tests.awkward_tables import HIGHEST, LOWEST
from tests.helpers import assert_rows, collect_rows

EXPECTED_PARSE_RESULTS = {
    "1\t2": (1, 2, 1),
    "1\t2\t7": (1, 2, 7),
    " 1 \t\x002\x1f": (1, 2, 1),
    "1\t2\t\t": (1, 2, 1),
    "+01\t-2\t-3": (1, -2, -3),
    f"{LOWEST}\t{HIGHEST}\t0": (LOWEST, HIGHEST, 0),
    "": "field_count",
    "\t": "field_count",
    "1\t\t": "field_count",
    "1,2": "field_count",
    "1\t2\t3\t4": "field_count",
    "1\t2\t\t4": "field_count",
    "1\t\t2": "number",
    "1\t2\t ": "number",
    "a\t2": "number",
    "+\t2": "number",
    "1.\t2": "number",
    "1\x7f\t2": "number",
    "١\t2": "number",
    "1\t2\t0.5": "number",
    f"{HIGHEST + 1}\t2": "number",
    f"{LOWEST - 1}\t2": "number",
}


def get_parse_results(spark, lines, fmt):
    lines_df = create_small_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    )
    rows = collect_rows(
        parse_lines(lines_df, fmt).select("line_id", "reason", "src", "dst", "w")
    )
    return {lines[line_id]: reason or tuple(edge) for line_id, reason, *edge in rows}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_lines_and_flags_malformed_lines(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            get_parse_results(spark, list(EXPECTED_PARSE_RESULTS), EdgeListFormat())
            == EXPECTED_PARSE_RESULTS
        )


def test_custom_delimiter_and_id_conversion(spark):
    fmt = EdgeListFormat(
        "->|;", lambda key: F.regexp_substr(key, F.lit(r"(?<=^u)\d+$"))
    )
    expected = {"u1 -> u2": (1, 2, 1), "u3->u4;9": (3, 4, 9), "u1 -> 2": "number"}
    assert get_parse_results(spark, list(expected), fmt) == expected


def test_every_line_of_every_file_is_accepted_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.txt").write_bytes(b"1\t2\r\n# note\r\n3\t4\t5")
    (input_dir / "b.txt.gz").write_bytes(gzip.compress(b"1\t2\n\n"))
    edges = import_edges(read_lines(spark, str(input_dir)), str(tmp_path / "out"))
    assert_rows(edges.select("src", "dst", "w"), [(1, 2, 1), (1, 2, 1), (3, 4, 5)])
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows(
        quarantined_df.select(F.substring_index("file_name", "/", -1), "message"),
        [("a.txt", "invalid input line: # note"), ("b.txt.gz", "invalid input line: ")],
    )


def test_strict_mode_reports_first_malformed_line_across_input_splits(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("1\t2\n" * 300 + "the first\n" + "1\t2\nanother\n" * 300)
    with (
        overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}),
        pytest.raises(InvalidLineError, match="^invalid input line: the first$"),
    ):
        detect_from_text(spark, str(path), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_rejects_input_without_edges(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# nothing\n")
    with pytest.raises(GraphWeightError):
        detect_from_text(spark, str(tmp_path / "edges.txt"), str(tmp_path / "out"))
