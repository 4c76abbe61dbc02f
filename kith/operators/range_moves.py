"""Per-partition superstep functions for :mod:`kith.plans.routed_cycles`.

Each partition holds a range of vertices with their :class:`RangeTopology` and a :class:`LocalView`
of neighbouring labels, plus the :class:`CommunityState` of a range of communities. A community is
identified by a *code* that packs its partition id and its rank within that partition. Codes sort in
the same order as labels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from kith.functions.arrays import (
    group_offsets,
    distinct,
    find_in_sorted,
    narrowed,
    get_group_rows,
    find_run_starts,
    sum_by_key,
)
from kith.runtime.parcels import Inbox, Message, SuperstepResult, build_messages

Arrays = dict[str, np.ndarray]

MEMBER_COLUMNS = ("vid", "community", "k", "weight_in", "m", "part")
RANGE_RECORD_COLUMNS = (*MEMBER_COLUMNS, "s_tot", "inner_weight", "linked", "modified")
LINK_COLUMNS = ("src", "dst", "w")

_SHIFT = 32
_LOW_MASK = 2**_SHIFT - 1


@dataclass(frozen=True)
class Ranges:
    """The lower bound of each range partition after the first, and the hubs sorted by id."""

    count: int
    of_vertices: np.ndarray
    of_labels: np.ndarray
    hubs: Arrays

    def home(self, vid: np.ndarray) -> np.ndarray:
        """Return the partition that owns each vertex."""
        return self.of_vertices.searchsorted(vid, "right")

    def address_members(self, vid: np.ndarray, *columns: np.ndarray) -> list[Message]:
        """Route each :data:`MEMBER_COLUMNS` row to the partition that owns its vertex."""
        return build_messages("members", self.home(vid), vid, *columns)

    def address_edges(
        self, src: np.ndarray, dst: np.ndarray, w: np.ndarray
    ) -> list[Message]:
        """Route each edge to both endpoints. Hubs receive only hub-to-hub edges, summed by pair."""
        vid = np.r_[src, dst]
        nbr = np.r_[dst, src]
        w = np.r_[w, w]
        hubs = self.hubs["vid"]
        from_hub = np.isin(vid, hubs)
        hub_to_hub = from_hub & np.roll(from_hub, len(src))
        non_hub_rows = np.flatnonzero(~from_hub)
        pair_key = hubs.searchsorted(vid[hub_to_hub]) << _SHIFT | hubs.searchsorted(
            nbr[hub_to_hub]
        )
        pair_key, pair_weights = sum_by_key(pair_key, w[hub_to_hub])
        non_hub_rows = non_hub_rows[vid[non_hub_rows].argsort()]
        vid = np.r_[vid[non_hub_rows], hubs[pair_key >> _SHIFT]]
        nbr = np.r_[nbr[non_hub_rows], hubs[pair_key & _LOW_MASK]]
        return build_messages(
            "arcs", self.home(vid), vid, nbr, np.r_[w[non_hub_rows], pair_weights]
        )


@dataclass(frozen=True)
class RangeTopology:
    """The static structure of a range of ``vertices``, unaffected by moves.

    The vertices and their neighbours are *visible* to this partition and indexed in id order.
    ``own`` and ``read`` hold the indices of the local vertices and the arc targets, and
    ``first_seen`` holds the first index for each owning partition. ``ties`` are the edges to hubs.
    ``readers`` maps each vertex to the partitions where it is visible and its position in each.
    The ``hubs`` are visible to every partition.
    """

    vertices: Arrays
    is_hub: np.ndarray
    own: np.ndarray
    first_arc: np.ndarray
    read: np.ndarray
    w: np.ndarray
    first_seen: np.ndarray
    ties: Arrays
    hubs: np.ndarray
    readers: Arrays | None = None


@dataclass(frozen=True)
class LocalView:
    """Each visible vertex's ``label``, as an index into the sorted ``codes`` and their ``totals``.

    For each local vertex, ``inner`` is its intra-community edge weight, and ``leeway`` is how much
    community totals can change before the vertex must be rescored.
    """

    label: np.ndarray
    codes: np.ndarray
    totals: np.ndarray
    inner: np.ndarray
    leeway: np.ndarray
    movers: np.ndarray


@dataclass(frozen=True)
class CommunityState:
    """A range of communities, the partitions subscribed to each, and their ``links`` from hubs.

    ``passing`` holds messages from the same shuffle that are addressed to the partition's vertices.
    """

    names: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray
    watchers: np.ndarray
    links: list[np.ndarray]
    passing: Inbox


def pack_arcs(ranges: Ranges, resting: np.ndarray, inbox: Inbox) -> SuperstepResult:
    """Build the partition's topology, and request community codes and neighbour labels.

    Arcs from hubs and inactive (``resting``) parts are excluded from the adjacency arrays.
    """
    columns = inbox.read("members", len(MEMBER_COLUMNS))[1:]
    order = columns[0].argsort()
    vertices = {
        name: column[order]
        for name, column in zip(MEMBER_COLUMNS, columns, strict=True)
    }
    ids, num_vertices = vertices["vid"], len(order)
    _, vid, nbr, w = inbox.read("arcs", 3)
    src_idx = ids.searchsorted(vid)
    is_hub = np.isin(ids, ranges.hubs["vid"])

    # Each hub also gets a self-link, with no underlying arc, to mark its own community.
    (arcs_to_hubs, hub_idx), (local_hubs, self_hub_idx) = (
        find_in_sorted(ranges.hubs["vid"], endpoint) for endpoint in (nbr, ids)
    )
    hub_link_src = np.r_[src_idx[arcs_to_hubs], local_hubs]
    order = hub_link_src.argsort()
    hub_links = {
        "first": group_offsets(hub_link_src, num_vertices),
        "hub": narrowed(np.r_[hub_idx, self_hub_idx][order]),
        "w": np.r_[w[arcs_to_hubs], np.zeros_like(local_hubs)][order],
        "own": order >= len(arcs_to_hubs),
    }

    is_scored = ~(is_hub | np.isin(vertices["part"], resting))[src_idx]
    visible_ids, visible_idx = np.unique(
        np.r_[ids, ranges.hubs["vid"], nbr[is_scored]], return_inverse=True
    )
    own_idx, hubs, nbr_idx = np.split(
        visible_idx, [num_vertices, num_vertices + len(ranges.hubs["vid"])]
    )
    pair_key, w = sum_by_key(src_idx[is_scored] << _SHIFT | nbr_idx, w[is_scored])
    own_idx, hubs, nbr_idx = map(narrowed, (own_idx, hubs, pair_key & _LOW_MASK))
    partitions = ranges.home(visible_ids)
    labels = distinct(vertices["community"])
    arc_offsets = group_offsets(pair_key >> _SHIFT, num_vertices)
    partition_offsets = group_offsets(partitions, ranges.count)
    return SuperstepResult(
        RangeTopology(
            vertices,
            is_hub,
            own_idx,
            arc_offsets,
            nbr_idx,
            narrowed(w),
            partition_offsets,
            hub_links,
            hubs,
        ),
        build_messages("reads", partitions, visible_ids)
        + build_messages(
            "names", ranges.of_labels.searchsorted(labels, "right"), labels
        ),
    )


def open_ledger(inbox: Inbox) -> SuperstepResult:
    """Initialise the community state for the received labels, and reply with their codes."""
    sender, requested_labels = inbox.read("names", 1)
    labels = distinct(requested_labels)
    empty = np.empty(0, np.int64)
    zeros = np.zeros_like(labels)
    codes = inbox.number << _SHIFT | labels.searchsorted(requested_labels)
    ledger = CommunityState(
        labels, zeros, zeros, empty, [empty] * 4, inbox.only("reads")
    )
    return SuperstepResult(ledger, build_messages("codes", sender, codes))


def connect(
    arcs: RangeTopology, ledger: CommunityState, inbox: Inbox
) -> SuperstepResult:
    """Replace the initial labels with codes, and record which partitions read each vertex."""
    labels = arcs.vertices["community"]
    ids = arcs.vertices["vid"]
    codes = inbox.read("codes", 1)[1][distinct(labels).searchsorted(labels)]
    sender, requested_ids = ledger.passing.read("reads", 1)
    vertex = ids.searchsorted(requested_ids)
    position = np.arange(len(sender)) - group_offsets(sender, 0)[sender]
    order = vertex.argsort()
    readers = {
        "first": group_offsets(vertex, len(ids)),
        "partition": narrowed(sender)[order],
        "place": narrowed(position)[order],
    }
    return SuperstepResult(
        replace(arcs, vertices=arcs.vertices | {"community": codes}, readers=readers)
    )


def enter(arcs: RangeTopology, _: Inbox) -> SuperstepResult:
    """Initialise the local view, and add every vertex to its initial community."""
    empty = np.empty(0, np.int64)
    zeros = np.zeros(len(arcs.own), np.int64)
    view = LocalView(
        np.zeros(arcs.first_seen[-1], np.int8), empty, empty, zeros, zeros, empty
    )
    return SuperstepResult(
        view,
        _build_move_messages(
            arcs, np.arange(len(zeros)), arcs.vertices["community"], empty
        ),
    )


def book(
    hubs: Arrays, zero_totals: bool, ledger: CommunityState, inbox: Inbox
) -> SuperstepResult:
    """Apply moves, then send changed totals to subscribers and candidate communities to hubs."""
    _, code, weight_delta, size_delta = inbox.read("weights", 3)
    totals = ledger.totals.copy()
    sizes = ledger.sizes.copy()
    np.add.at(totals, code & _LOW_MASK, weight_delta)
    np.add.at(sizes, code & _LOW_MASK, size_delta)
    changed = np.zeros(len(sizes), bool)
    code_prefix = inbox.number << _SHIFT
    changed[code & _LOW_MASK] = True

    _, code, partition = inbox.read("watchers", 2)
    subscribers = distinct(ledger.watchers, (code & _LOW_MASK) << _SHIFT | partition)
    subscribers = subscribers[(sizes > 0)[subscribers >> _SHIFT]]
    to_notify = subscribers[changed[subscribers >> _SHIFT]]
    messages = build_messages(
        "totals",
        to_notify & _LOW_MASK,
        code_prefix | to_notify >> _SHIFT,
        totals[to_notify >> _SHIFT],
    )

    _, code, hub, *link_deltas = inbox.read("ties", 5)
    link_deltas = [hub << _SHIFT | code & _LOW_MASK, *link_deltas]
    links = sum_by_key(
        *map(np.concatenate, zip(ledger.links, link_deltas, strict=True))
    )
    is_adjacent, is_own = links[2] > 0, links[3] > 0
    key = links[0][is_adjacent]
    link_weight = links[1][is_adjacent]
    links, is_own = [column[is_adjacent | is_own] for column in links], is_own[
        is_adjacent
    ]
    hub, rank = key >> _SHIFT, key & _LOW_MASK
    score, _ = _scores(hubs, hub, is_own, link_weight, totals[rank] * (not zero_totals))
    candidate_idx = distinct(_argmax_per_vertex(hub, score), np.flatnonzero(is_own))
    hub = hub[candidate_idx]
    rank = rank[candidate_idx]
    candidates = (
        hubs["vid"][hub],
        code_prefix | rank,
        link_weight[candidate_idx],
        totals[rank],
    )
    messages += build_messages("offers", hubs["home"][hub], *candidates)
    return SuperstepResult(
        CommunityState(
            ledger.names, totals, sizes, subscribers, links, inbox.only("labels")
        ),
        messages,
    )


def cycle(
    lower: bool | None,
    resting: np.ndarray,
    zero_totals: bool,
    arcs: RangeTopology,
    view: LocalView,
    ledger: CommunityState,
    inbox: Inbox,
) -> SuperstepResult:
    """Move vertices to lower labels if ``lower`` is True, or to higher labels if it is False.

    If it is None, request the labels of all visible communities instead. The returned metrics count
    the moves per part and describe the labelling before those moves.
    """
    _, hub, candidate_codes, candidate_weights, candidate_totals = inbox.read(
        "offers", 4
    )
    view = _refresh_view(
        arcs, view, ledger.passing, inbox, candidate_codes, candidate_totals
    )
    vertices = arcs.vertices
    current_label = view.label[arcs.own]
    inner_weight = view.inner
    slack = view.leeway

    to_rescore = np.flatnonzero(
        (slack <= 0) | arcs.is_hub | (view.totals[current_label] == vertices["k"])
    )
    arc_idx, group_idx = get_group_rows(arcs.first_arc, to_rescore)
    hub_keys = vertices["vid"].searchsorted(hub) << _SHIFT | view.codes.searchsorted(
        candidate_codes
    )
    key, link_weight = sum_by_key(
        np.r_[
            (to_rescore << _SHIFT)[group_idx] | view.label[arcs.read[arc_idx]], hub_keys
        ],
        np.r_[arcs.w[arc_idx], candidate_weights],
    )
    vertex, label = key >> _SHIFT, key & _LOW_MASK
    is_own = label == current_label[vertex]
    score, bound = _scores(
        vertices, vertex, is_own, link_weight, view.totals[label] * (not zero_totals)
    )
    inner_weight[to_rescore] = 0
    inner_weight[vertex[is_own]] = link_weight[is_own]

    best_idx = _argmax_per_vertex(vertex, score)
    scored = vertex[best_idx]
    best_label = label[best_idx]
    if not zero_totals:
        # The margin is 0 if the vertex would gain by moving. A score changes by k per unit of total.
        best_other_score = np.maximum.reduceat(
            np.where(is_own, -bound, score), find_run_starts(vertex)
        )
        margin = np.maximum(score[best_idx], 0) - best_other_score
        slack[scored] = np.minimum(
            margin // 2 // np.maximum(abs(vertices["k"][scored]), 1), 2**62
        )

    nonempty_totals = ledger.totals[ledger.sizes > 0].tolist()
    metrics = {
        "communities": len(nonempty_totals),
        "squared_totals": sum(total * total for total in nonempty_totals),
        "inner_weight": int(inner_weight.sum() + vertices["weight_in"].sum()),
    }
    if lower is None:
        return SuperstepResult(
            view, build_messages("codes", view.codes >> _SHIFT, view.codes), metrics
        )
    is_allowed = (
        best_label < current_label[scored]
        if lower
        else best_label > current_label[scored]
    )
    should_move = (
        is_allowed & (score[best_idx] > 0) & ~np.isin(vertices["part"][scored], resting)
    )
    movers = scored[should_move]
    parts, move_counts = np.unique(vertices["part"][movers], return_counts=True)
    return SuperstepResult(
        replace(view, movers=movers),
        _build_move_messages(
            arcs,
            movers,
            view.codes[best_label[should_move]],
            view.codes[current_label[movers]],
        ),
        metrics | dict(zip(parts.tolist(), move_counts.tolist(), strict=True)),
    )


def tell_names(ledger: CommunityState, inbox: Inbox) -> SuperstepResult:
    """Reply with the community label for each requested code."""
    sender, codes = inbox.read("codes", 1)
    return SuperstepResult(
        None, build_messages("names", sender, ledger.names[codes & _LOW_MASK])
    )


def record(arcs: RangeTopology, view: LocalView, inbox: Inbox) -> SuperstepResult:
    """Serialise the local vertices as :data:`RANGE_RECORD_COLUMNS`, in columnar layout."""
    current_label = view.label[arcs.own]
    columns = arcs.vertices | {
        "community": inbox.read("names", 1)[1][current_label],
        "s_tot": view.totals[current_label],
        "inner_weight": view.inner + arcs.vertices["weight_in"],
        "linked": (np.diff(arcs.first_arc) > 0) | arcs.is_hub,
        "modified": np.bincount(view.movers, minlength=len(current_label)),
    }
    return SuperstepResult(
        np.stack(
            [columns[name] for name in RANGE_RECORD_COLUMNS], dtype="<i8"
        ).tobytes()
    )


def collapse(arcs: RangeTopology, view: LocalView, inbox: Inbox) -> SuperstepResult:
    """Aggregate this partition's inter-community edges and serialise them as :data:`LINK_COLUMNS`.

    An edge between a hub and a non-hub vertex is counted at the non-hub endpoint. Any other edge is
    counted at the endpoint with the lower label.
    """
    current_label = view.label[arcs.own].astype(np.int64)
    is_hub = np.zeros(len(view.label), bool)
    is_hub[arcs.hubs] = True
    src_label = current_label.repeat(np.diff(arcs.first_arc))
    dst_label = view.label[arcs.read]
    arc_mask = (src_label < dst_label) & ~is_hub[arcs.read]

    hub_link_src = np.arange(len(current_label)).repeat(np.diff(arcs.ties["first"]))
    vertex_label = current_label[hub_link_src]
    hub_label = view.label[arcs.hubs[arcs.ties["hub"]]]
    hub_link_mask = np.where(
        arcs.is_hub[hub_link_src], vertex_label < hub_label, vertex_label != hub_label
    )
    hub_link_keys = np.minimum(vertex_label, hub_label) << _SHIFT | np.maximum(
        vertex_label, hub_label
    )

    pair_key = np.r_[
        (src_label << _SHIFT | dst_label)[arc_mask], hub_link_keys[hub_link_mask]
    ]
    pair_key, w = sum_by_key(
        pair_key, np.r_[arcs.w[arc_mask], arcs.ties["w"][hub_link_mask]]
    )
    labels = inbox.read("names", 1)[1]
    return SuperstepResult(
        np.stack(
            [labels[pair_key >> _SHIFT], labels[pair_key & _LOW_MASK], w], dtype="<i8"
        ).tobytes()
    )


def _refresh_view(
    arcs: RangeTopology,
    view: LocalView,
    label_inbox: Inbox,
    inbox: Inbox,
    candidate_codes: np.ndarray,
    candidate_totals: np.ndarray,
) -> LocalView:
    """Return a copy of the view with the latest labels and totals, and the remaining ``leeway``."""
    sender, position, new_codes = label_inbox.read("labels", 2)
    moved_idx = arcs.first_seen[sender] + position
    label = view.label.copy()
    is_used = np.zeros(len(view.codes) + 1, bool)
    label[moved_idx] = -1
    is_used[label] = True
    has_moved = label < 0
    retained_idx = np.flatnonzero(is_used[:-1])

    codes = distinct(view.codes[retained_idx], new_codes, candidate_codes)
    old_to_new = np.zeros(len(is_used), np.int32)
    totals = np.zeros(len(codes), np.int64)
    old_to_new[retained_idx] = codes.searchsorted(view.codes[retained_idx])
    label = old_to_new[label]
    order = new_codes.argsort()
    label[moved_idx[order]] = codes.searchsorted(new_codes[order])
    totals[old_to_new[retained_idx]] = view.totals[retained_idx]
    _, changed_codes, changed_totals = inbox.read("totals", 2)
    matched_rows, code_idx = find_in_sorted(codes, changed_codes)
    totals[code_idx] = changed_totals[matched_rows]
    totals[codes.searchsorted(candidate_codes)] = candidate_totals

    max_drift = abs(totals[old_to_new[retained_idx]] - view.totals[retained_idx]).max(
        initial=0
    )
    slack = np.maximum(view.leeway - max_drift, 0)
    slack[has_moved[arcs.own]] = 0
    slack[
        arcs.first_arc.searchsorted(np.flatnonzero(has_moved[arcs.read]), "right") - 1
    ] = 0
    return LocalView(label, codes, totals, view.inner.copy(), slack, view.movers)


def _build_move_messages(
    arcs: RangeTopology,
    movers: np.ndarray,
    new_codes: np.ndarray,
    old_codes: np.ndarray,
) -> list[Message]:
    """Build updates for the moved vertices' readers and for their old and new communities."""
    codes, code_idx = np.unique(np.r_[new_codes, old_codes], return_inverse=True)
    row_idx, group_idx = get_group_rows(arcs.readers["first"], movers)
    partition = arcs.readers["partition"][row_idx]
    messages = build_messages(
        "labels", partition, arcs.readers["place"][row_idx], new_codes[group_idx]
    )

    def route_to_communities(
        kind: str, indices: np.ndarray, *columns: np.ndarray
    ) -> list[Message]:
        return build_messages(kind, codes[indices] >> _SHIFT, codes[indices], *columns)

    key = distinct((code_idx << _SHIFT)[group_idx] | partition)
    messages += route_to_communities("watchers", key >> _SHIFT, key & _LOW_MASK)
    vertex = np.r_[movers, movers[: len(old_codes)]]
    sign = np.repeat([1, -1], [len(new_codes), len(old_codes)])
    messages += route_to_communities(
        "weights", *sum_by_key(code_idx, sign * arcs.vertices["k"][vertex], sign)
    )
    row_idx, group_idx = get_group_rows(arcs.ties["first"], vertex)
    hub, w, is_own, sign = (
        *(arcs.ties[name][row_idx] for name in ("hub", "w", "own")),
        sign[group_idx],
    )
    key, *link_deltas = sum_by_key(
        code_idx[group_idx] << _SHIFT | hub, sign * w, sign * ~is_own, sign * is_own
    )
    return messages + route_to_communities(
        "ties", key >> _SHIFT, key & _LOW_MASK, *link_deltas
    )


def _scores(
    vertices: Arrays,
    vertex: np.ndarray,
    is_own: np.ndarray,
    link_weight: np.ndarray,
    total: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's exact :func:`~kith.operators.moves.move_score` and a magnitude bound."""
    m, k, weight_in = (vertices[name] for name in ("m", "k", "weight_in"))
    max_abs = [
        int(abs(values).max(initial=0))
        for values in (m, link_weight, weight_in, k, total)
    ]
    bound = max_abs[0] * (max_abs[1] + max_abs[2]) + max_abs[3] * (
        max_abs[3] + max_abs[4]
    )
    exact_dtype = np.int64 if bound < 2**62 else object
    m, k, is_own = m.astype(exact_dtype), k.astype(exact_dtype), np.flatnonzero(is_own)
    score = m[vertex] * link_weight - k[vertex] * total
    own_vertex = vertex[is_own]
    score[is_own] += (
        m[own_vertex] * weight_in[own_vertex] + k[own_vertex] * k[own_vertex]
    )
    score[is_own[total[is_own] == k[own_vertex]]] = 0
    return score, np.array([bound], exact_dtype)


def _argmax_per_vertex(vertex: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return the index of the highest score in each run of equal vertices; ties go to the last."""
    starts = find_run_starts(vertex)
    ends = np.r_[starts, len(vertex)][1:]
    max_idx = np.flatnonzero(
        score == np.maximum.reduceat(score, starts).repeat(ends - starts)
    )
    return max_idx[max_idx.searchsorted(ends) - 1]
