"""Generate a small dataset of edge cases. All rows, including malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HUB_VID = 7
CHANGE_COLUMNS = "change_id src dst op w changed_at arrived_at"

_COLUMN_TYPES = {
    **dict.fromkeys(["file_name", "line", "folder", "op", "topic"], pa.string()),
    **dict.fromkeys(["src_key", "dst_key"], pa.string()),
    **dict.fromkeys(["changed_at", "arrived_at"], pa.timestamp("us", "UTC")),
    **dict.fromkeys(["min_advance", "advance"], pa.int32()),
}


def write_table(folder, name, columns, rows):
    """Write rows to ``<name>.parquet``. Columns not in ``_COLUMN_TYPES`` default to bigint."""
    schema = pa.schema(
        [(column, _COLUMN_TYPES.get(column, pa.int64())) for column in columns.split()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet")


def write_edge_case_tables(folder):
    rng = random.Random(11)
    ids = [LOWEST, HIGHEST, -1, 0, 2**53, 2**53 + 1, *rng.sample(range(-900, -1), 40)]
    ids += rng.sample(range(1000, 9000), 74)
    rng.shuffle(ids)
    clusters = [ids[start : start + 12] for start in range(0, len(ids), 12)]
    edges = _edges(rng, ids, clusters)
    write_table(folder, "graph_edges", "src dst w", edges)
    write_table(folder, "edge_lines", "line_id file_name line", _make_edge_lines(edges))
    write_table(folder, "named_edges", "src_key dst_key w", _make_named_edges(rng))
    write_table(
        folder, "edge_changes", CHANGE_COLUMNS, _make_edge_changes(rng, ids, edges)
    )
    write_table(folder, "level_lines", "folder line", _make_level_lines())

    def make_noisy_labels():
        rows = [
            (v, rng.choice([c[0]] * 8 + [None, rng.choice(ids)]))
            for c in clusters
            for v in c
        ]
        return rng.sample(rows, 108)

    states = [
        (vid, label, rng.choice([None, 0, 0, 4])) for vid, label in make_noisy_labels()
    ]
    states += [
        (501, 501, 6),
        (502, clusters[0][0], None),
        (503, None, -2),
        (HUB_VID, clusters[1][0], 0),
    ]
    states += [(vid, 100, 0) for vid in range(100, 125) if vid != 110]
    write_table(folder, "vertex_states", "vid community weight_in", states)
    write_table(
        folder,
        "past_labels",
        "vid community",
        make_noisy_labels() + [(601, 5), (602, 5)],
    )

    words = ["chess", "Chess", "chess ", "échecs", "", "🎲", "ｃ"]
    topics = [
        (vid, rng.choice([words[n % len(words)]] * 4 + [None, rng.choice(words)]))
        for n, cluster in enumerate(clusters)
        for vid in cluster[:9]
    ]
    write_table(folder, "vertex_topics", "vid topic", topics + [(701, "chess")])
    members = [
        (n, vid)
        for n, cluster in enumerate(clusters)
        for vid in rng.choices(cluster, k=7)
    ]
    members += [(50, None), (51, 801), (52, HUB_VID), (0, None)] + [
        (53, vid) for vid in ids[::2]
    ]
    write_table(folder, "group_members", "group_id vid", members)
    configs = [(1, None, None), (2, 0, 0), (3, 2000, 2), (4, 1, 1), (5, 2**31 - 1, -1)]
    write_table(folder, "run_configs", "config_id min_advance advance", configs)
    keys = [LOWEST, -3, 0, 1, 2, 3, 4, 5, HIGHEST, None]
    line_items = [
        (key, rng.choice(keys[max(0, n - 1) : n + 2])) for n, key in enumerate(keys)
    ]
    line_items += [(rng.choice(keys), rng.choice(keys)) for _ in range(15)]
    write_table(folder, "lineitem", "l_suppkey l_partkey", line_items + line_items[:8])


def _edges(rng, ids, clusters):
    weights = [None, None, 1, 2, 3, 9, 0, -1]
    pairs = [
        pair
        for vids in clusters
        for pair in combinations(vids, 2)
        if rng.random() < 0.65
    ]
    pairs += [tuple(rng.sample(ids, 2)) for _ in range(60)]
    pairs += [(HUB_VID, vid) for vid in ids[:110]] + [(HUB_VID, ids[0])] * 40
    pairs += [(dst, src) for src, dst in rng.sample(pairs, 50)] + rng.sample(pairs, 50)
    edges = [(src, dst, rng.choice(weights)) for src, dst in pairs]
    chain = [(a, b, 1) for a, b in pairwise(range(100, 125))]
    self_loops = [(200, 200, 3), (201, 201, None), (201, 202, 1), (ids[3], ids[3], 2)]
    isolated_pairs = [
        (300, 301, 2),
        (303, 302, 0),
        (304, 305, -4),
        (306, 307, 5),
        (307, 306, -5),
    ]
    leaf_edges = [(400, ids[5], 2), (ids[5], 401, -2), (402, HUB_VID, 700)]
    return edges + chain + self_loops + isolated_pairs + leaf_edges


def _make_edge_lines(edges):
    valid_lines = [
        f"{src}\t{dst}" + ("" if w is None else f"\t{w}") for src, dst, w in edges
    ]
    cases = [
        "\ufeff1\t2",
        " 1 \t 2 ",
        "1\t2\t\t",
        "+1\t-2\t-3",
        "\x0b3\t\x004\x1f",
        "1\t2\r",
        "",
    ]
    cases += [
        "\t",
        "1",
        "1\t\t",
        "1\t\t2",
        "\t1\t2",
        "1\t2\t ",
        "1\t2\t3\t4",
        "1\t2\t\t4",
        "# a\tb",
    ]
    cases += [
        "1\t2\t0.5",
        "1\t2\t1e3",
        "1\xa0\t2",
        "１\t2",
        "1\x7f\t2",
        "1\t2\x85",
        "1 1\t2",
        "-\t2",
    ]
    cases += [
        f"{HIGHEST + 1}\t1",
        f"{'0' * 30}5\t-0",
        "1,2",
        "1; 2 ,3,",
        " 1 2",
        f"1{' ' * 6000}2;",
    ]
    lines = cases + valid_lines + cases
    return [
        (3 * n, ["a.txt", "A.txt", "b c"][n * 3 // len(lines)], t)
        for n, t in enumerate(lines)
    ]


def _make_named_edges(rng):
    handles = [
        "ann",
        "Ann",
        "ann b",
        "e\u0301",
        "\xe9",
        "\uff5a",
        "😀",
        "a,'\"",
        "x" * 2000,
        "\xa0",
    ]
    handles += ["x" * 1999 + "y"] + [f"user{n}" for n in range(25)]
    rows = [
        (rng.choice(["", " ", "\t"]) + src_key, dst_key + rng.choice(["", "\x0b "]), w)
        for n, src_key in enumerate(handles)
        for dst_key in rng.choices(handles[max(0, n - 3) : n + 3], k=3)
        for w in [rng.choice([None, 1, 4, 0, -1, 2])]
    ]
    return (
        rows
        + rows[:9]
        + [(None, "ann", 1), ("ann", "", 1), (" \t", "lost", 1), (None, None, 3)]
    )


def _make_edge_changes(rng, ids, edges):
    pairs = [edge[:2] for edge in rng.sample(edges, 60)] + [
        (None, HUB_VID),
        (ids[0], None),
    ]
    pairs += [
        (new_vid, rng.choice(ids + [901, 902])) for new_vid in [901, 902, 903, 904] * 4
    ]
    pairs.append((905, 905))
    end_of_week = datetime(2024, 3, 10, 23, 59, 59, 999999, UTC)
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=5),
        timedelta(days=-3),
    ]
    rows = []
    for change_id in rng.sample(range(-200, 200), 400):
        op = rng.choice(["add"] * 8 + ["drop", "drop", "touch", "ADD"])
        w = rng.choice([None, 1, 5, 0, -2])
        changed_at = end_of_week + rng.choice(offsets)
        arrived_at = changed_at + timedelta(days=rng.randrange(7))
        rows.append((change_id, *rng.choice(pairs), op, w, changed_at, arrived_at))
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    rows.append((999, 1, 2, "add", -3, before_epoch, end_of_week))
    return rows + rng.sample(rows, 40)


def _make_level_lines():
    def make_row(level, *fields):
        line = "({},{{community:{},SigmaTotal:{},internalWeight:{},nodeWeight:{}}})".format(
            *fields
        )
        return f"vertices.{level}", line

    rows = [make_row(0, vid, vid // 3 * 3, 6, 0, 2) for vid in range(-3, 12)]
    rows += [make_row(1, vid, vid // 6 * 6, 12, 4, 2) for vid in (0, 3, 6, 77)]
    rows += [
        make_row("02", 0, 0, 24, 20, 4),
        make_row(4, 0, 1, 1, 1, 0),
        make_row(5, 1, 1, 1, 1, 0),
    ]
    rows += [
        make_row(0, 1, 3, -5, 0, 2),
        make_row(0, "01", 3, -5, 0, 2),
        make_row(0, 2, 0, 7, 0, 2),
    ]
    rows += [
        make_row(0, HIGHEST, LOWEST, 0, 0, 0),
        make_row(0, HIGHEST + 1, 1, 1, 1, 1),
    ]
    rows += [
        make_row(0, "+4", 1, 1, 1, 1),
        make_row("1234567890", 1, 1, 1, 1, 1),
        make_row("", *[1] * 5),
    ]
    valid = rows[0][1]
    invalid = ["", valid[:-1], valid + " ", valid * 2, valid.lower(), "\ufeff" + valid]
    invalid.append("Edge(1,2,3)")
    rows += [("vertices.0", line) for line in invalid] + [
        ("Vertices.0", valid),
        ("vertices.7", ""),
    ]
    rows += [("edges.0", f"Edge({a},{b},1)") for a, b in pairwise(range(-3, 14))]
    rows += [
        ("edges.0", "Edge(1,2,1)"),
        ("edges.0", "Edge(5,5,-2)"),
        ("edges.0", "Edge(1,2)"),
    ]
    return rows + [
        ("edges.1", "Edge(0,3,2)"),
        ("edges.9", "Edge(1,1,1)"),
        ("notes", "Edge(1,2,3)"),
    ]
