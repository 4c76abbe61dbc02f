"""Common table expressions (CTEs) shared by the SQL definitions of several queries."""

EDGES_CTE = """
edges AS (SELECT src, dst, coalesce(w, 1) AS w FROM graph_edges),
arcs AS (SELECT src AS vid, dst AS nbr, w FROM edges UNION ALL SELECT dst, src, w FROM edges),
neighbors AS (SELECT vid, nbr, sum(w)::BIGINT AS w FROM arcs WHERE vid <> nbr GROUP BY ALL)"""

LABELLED_GRAPH_CTE = f"""{EDGES_CTE},
degrees AS (SELECT vid, sum(w)::BIGINT AS s_in FROM arcs GROUP BY vid),
plain_vertices AS (
    SELECT vid, coalesce(s.community, vid) AS community, coalesce(s.weight_in, 0) AS weight_in,
           coalesce(d.s_in, 0) AS s_in, d.s_in IS NOT NULL AS linked
    FROM degrees d FULL JOIN vertex_states s USING (vid)),
vertices AS (
    SELECT *, (weight_in + s_in)::HUGEINT AS k, sum(weight_in + s_in) OVER () AS m,
           (sum(weight_in + s_in) OVER (PARTITION BY community))::BIGINT AS s_tot
    FROM plain_vertices),
labelled_arcs AS (
    SELECT a.*, v.community, n.community AS com
    FROM arcs a JOIN vertices v USING (vid) JOIN vertices n ON n.vid = a.nbr)"""

LABELS_CTE = (
    "labels AS (SELECT vid, coalesce(community, vid) AS community FROM vertex_states)"
)

CHANGES_CTE = """
changes AS (
    SELECT DISTINCT change_id, src, dst, op, coalesce(w, 1) AS w,
           make_timestamp(epoch_us(changed_at)) AS changed_at
    FROM edge_changes WHERE src IS NOT NULL AND dst IS NOT NULL AND op IN ('add', 'drop')),
adds AS (SELECT * FROM changes WHERE op = 'add'),
live_adds AS (
    SELECT * FROM adds a WHERE NOT EXISTS (
        SELECT 1 FROM changes d
        WHERE d.op = 'drop' AND d.src = a.src AND d.dst = a.dst
          AND (d.changed_at > a.changed_at
               OR d.changed_at = a.changed_at AND d.change_id > a.change_id)))"""


def build_parsed_lines_cte(delimiter: str) -> str:
    """Build the ``parsed`` CTE: ``edge_lines`` with ``src, dst, w`` and a rejection ``reason``."""
    return rf"""
split AS (SELECT *, regexp_split_to_array(line, '{delimiter}') AS pieces FROM edge_lines),
fielded AS (
    SELECT *, pieces[1:list_max([CASE WHEN pieces[i] <> '' THEN i ELSE 0 END
                                 FOR i IN range(0, len(pieces) + 1)])] AS fields
    FROM split),
converted AS (
    SELECT *, [TRY_CAST(regexp_extract(f, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT)
               FOR f IN fields] AS numbers
    FROM fielded),
parsed AS (
    SELECT line_id, file_name, line, numbers[1] AS src, numbers[2] AS dst,
           coalesce(numbers[3], 1) AS w,
           CASE WHEN len(fields) NOT IN (2, 3) THEN 'field_count'
                WHEN list_count(numbers) < len(fields) THEN 'number' END AS reason
    FROM converted)"""
