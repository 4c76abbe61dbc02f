"""Queries that convert raw text lines and string keys into typed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import vertex_ids
from kith.operators.graph import (
    RECORD_COLUMNS,
    build_initial_records,
    build_vertex_table,
)
from kith.queries.shared_sql import build_parsed_lines_cte
from kith.runtime.scratch import materialize, new_output_folder
from kith.sources.edge_lists import (
    EdgeListFormat,
    select_valid_edges,
    parse_lines,
    quarantine_rejects,
)
from kith.sources.tables import read_table

COMMON_DELIMITERS = r"[,;\t ]+"


def edge_list_rejects(
    spark: SparkSession, data_dir: str, strict: bool = False, folder: str | None = None
) -> DataFrame:
    """Quarantine and return malformed lines, or fail on the first one if ``strict`` is set."""
    parsed_lines = parse_lines(read_table(spark, data_dir, "edge_lines"))
    folder = folder or new_output_folder(spark, "edge_list_rejects")
    return quarantine_rejects(parsed_lines, folder, strict)


EDGE_LIST_REJECTS_SQL = f"""
WITH {build_parsed_lines_cte(chr(9))}
SELECT line_id, file_name, reason, 'invalid input line: ' || line AS message,
       line_id = min(line_id) OVER (PARTITION BY file_name) AS first_in_file
FROM parsed WHERE reason IS NOT NULL"""


def edge_list_custom_divider(
    spark: SparkSession, data_dir: str, divider: str = COMMON_DELIMITERS
) -> DataFrame:
    """Parse edges with a delimiter regex (by default commas, semicolons, tabs and spaces)."""
    return select_valid_edges(
        parse_lines(read_table(spark, data_dir, "edge_lines"), EdgeListFormat(divider))
    )


EDGE_LIST_CUSTOM_DIVIDER_SQL = f"""
WITH {build_parsed_lines_cte(COMMON_DELIMITERS)}
SELECT line_id, src, dst, w FROM parsed WHERE reason IS NULL"""


def initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial vertex records from a text edge list, each in a singleton community."""
    edges = select_valid_edges(parse_lines(read_table(spark, data_dir, "edge_lines")))
    return build_initial_records(build_vertex_table(edges)).select(*RECORD_COLUMNS)


INITIAL_STATE_SQL = f"""
WITH {build_parsed_lines_cte(chr(9))}
SELECT vid, vid AS community, sum(w)::BIGINT AS s_tot, 0::BIGINT AS weight_in,
       sum(w)::BIGINT AS s_in, false AS modified
FROM (SELECT unnest([src, dst]) AS vid, w FROM parsed WHERE reason IS NULL) GROUP BY vid"""


def external_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assign bigint surrogate ids to the keys in ``named_edges`` and write the lookup table."""
    valid_edges, _ = vertex_ids.clean_text_keys(
        read_table(spark, data_dir, "named_edges")
    )
    edges = materialize(vertex_ids.merge_keyed(valid_edges))
    folder = folder or new_output_folder(spark, "external_ids")
    id_lookup = vertex_ids.id_dictionary(edges, path=folder)
    return vertex_ids.with_ids(edges, id_lookup).select(
        "src_key", "dst_key", "src", "dst", "w"
    )


EXTERNAL_IDS_SQL = r"""
WITH trimmed AS (
    SELECT regexp_replace(src_key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src_key,
           regexp_replace(dst_key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst_key, w
    FROM named_edges),
merged AS (
    SELECT src_key, dst_key, sum(coalesce(w, 1))::BIGINT AS w
    FROM trimmed WHERE src_key <> '' AND dst_key <> '' GROUP BY ALL),
ids AS (
    SELECT handle, row_number() OVER (ORDER BY handle) - 1 AS vid
    FROM (SELECT src_key AS handle FROM merged UNION SELECT dst_key FROM merged))
SELECT src_key, dst_key, s.vid AS src, d.vid AS dst, w
FROM merged JOIN ids s ON s.handle = src_key JOIN ids d ON d.handle = dst_key"""
