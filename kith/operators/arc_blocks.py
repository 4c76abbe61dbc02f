"""Array representation of one partition's arcs, used to find the best moves without hashing.

Spark partitions the arcs and caches the blocks. A block holds a snapshot of the labels and totals
from when it was built; applying a :class:`Patch` brings them up to date.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Arrays = dict[str, np.ndarray]

TOTAL_COLUMNS = ("community", "s_tot", "size")
ORIGIN_COLUMNS = ("origin", "origin_total", "origin_size")


def _empty_arrays(*names: str) -> Arrays:
    return {name: np.empty(0, np.int64) for name in names}


@dataclass(frozen=True)
class Patch:
    """Updated labels of moved vertices and totals of the affected communities, sorted by key.

    ``places`` holds the index of each label's community in ``totals``.
    """

    labels: Arrays = field(default_factory=lambda: _empty_arrays("vid", "community"))
    totals: Arrays = field(default_factory=lambda: _empty_arrays(*TOTAL_COLUMNS))
    places: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    def after(self, moves: Arrays) -> tuple[Patch, dict[str, int]]:
        """Merge a cycle's moves; return the new patch and ``communities, squared_totals`` deltas."""
        affected = {
            new: np.r_[moves[new], moves[old]]
            for new, old in zip(TOTAL_COLUMNS, ORIGIN_COLUMNS, strict=True)
        }
        community_idx, unique_idx = _factorize(affected["community"])
        totals = _take(affected, unique_idx)
        old_s_tot = totals["s_tot"].astype(object)
        np.add.at(totals["s_tot"], community_idx, np.r_[moves["k"], -moves["k"]])
        np.add.at(totals["size"], community_idx, np.repeat([1, -1], len(moves["k"])))
        deltas = {
            "communities": -int(np.count_nonzero(totals["size"] == 0)),
            "squared_totals": int(
                (totals["s_tot"].astype(object) ** 2 - old_s_tot**2).sum()
            ),
        }
        labels = _upsert(self.labels, moves, "vid")
        totals = _upsert(self.totals, totals, "community")
        label_idx = pc.index_in(
            pa.array(labels["community"]), pa.array(totals["community"])
        )
        return Patch(labels, totals, label_idx.to_numpy()), deltas


@dataclass(frozen=True)
class Scoring:
    """Parameters for scoring candidate communities as in :func:`~kith.operators.moves.move_score`.

    ``m`` is None if it is stored per vertex. ``by_weight`` keeps the current community as a
    candidate regardless of its total; if every ``k`` is also 0, only the link weight counts.
    """

    m: int | None
    factors: str
    by_weight: bool = False


@dataclass(frozen=True)
class Block:
    """Arcs as index pairs: source ``reader`` in ``vertices``, target ``read`` in the sorted ``nbr``.

    ``label`` is each neighbour's index in ``totals``, and ``own`` each vertex's index in ``nbr``.
    """

    vertices: Arrays
    own: np.ndarray
    reader: np.ndarray
    read: np.ndarray
    w: np.ndarray
    nbr: np.ndarray
    label: np.ndarray
    totals: Arrays

    @classmethod
    def of(cls, arcs: pa.Table) -> Block:
        """Build a block from ``vid, nbr, w``, :data:`TOTAL_COLUMNS` and any vertex attributes.

        Each vertex must have one self-arc with a null ``w``. ``nbr`` and ``size`` are optional if
        the block will not be patched.
        """
        columns = arcs.column_names
        is_self_arc = arcs["w"].is_null()
        self_arcs = arcs.filter(is_self_arc)
        out_arcs = arcs.select(["vid", "w"]).drop_null()
        nbr = arcs["nbr" if "nbr" in columns else "community"].to_numpy()
        nbr_idx, nbr_rows = _factorize(nbr)
        label_idx, label_rows = _factorize(arcs["community"].to_numpy()[nbr_rows])
        totals = {
            name: arcs[name].to_numpy()[nbr_rows[label_rows]]
            for name in TOTAL_COLUMNS
            if name in columns
        }
        totals.setdefault("size", np.zeros(len(label_rows), np.int64))
        return cls(
            {
                name: self_arcs[name].to_numpy()
                for name in columns
                if name not in ("nbr", "w", *TOTAL_COLUMNS)
            },
            nbr_idx[is_self_arc.to_numpy()],
            pc.index_in(out_arcs["vid"], self_arcs["vid"]).to_numpy(),
            nbr_idx[~is_self_arc.to_numpy()],
            _downcast(out_arcs["w"].to_numpy()),
            nbr[nbr_rows],
            label_idx,
            {name: _downcast(values) for name, values in totals.items()},
        )

    def patched(self, patch: Patch) -> Block:
        """Return a copy with updated labels and totals. Totals of new communities are appended."""
        moved_nbr_idx, patch_label_idx = _intersect_indices(
            self.nbr, patch.labels["vid"]
        )
        block_total_idx, patch_total_idx = _intersect_indices(
            self.totals["community"], patch.totals["community"]
        )
        community_count = len(self.totals["community"])
        patch_to_block = np.arange(
            community_count, community_count + len(patch.totals["community"])
        )
        patch_to_block[patch_total_idx] = block_total_idx
        totals = {
            name: np.r_[self.totals[name], patch.totals[name]] for name in TOTAL_COLUMNS
        }
        for name, values in totals.items():
            values[block_total_idx] = patch.totals[name][patch_total_idx]
        label_idx = self.label.copy()
        label_idx[moved_nbr_idx] = patch_to_block[patch.places[patch_label_idx]]
        return replace(self, label=label_idx, totals=totals)

    def moves(self, scoring: Scoring, lower: bool) -> Arrays:
        """Return the best moves that go to a lower label if ``lower``, otherwise to a higher one."""
        vertex_idx, label_idx, link_weight = self._candidates(scoring)
        terms = self._terms(vertex_idx, label_idx)
        exact_dtype = np.int64 if scoring.factors == "bigint" else object
        m = (
            self.vertices["m"][vertex_idx].astype(exact_dtype)
            if scoring.m is None
            else scoring.m
        )
        k = self.vertices["k"][vertex_idx].astype(exact_dtype, copy=False)
        score = (
            m * (link_weight + terms["bonus"]).astype(exact_dtype, copy=False)
            - k * terms["others"]
        )
        best = _find_group_maxima(vertex_idx, score)
        best = best[score[best] > 0]
        best = best[
            _find_group_maxima(
                vertex_idx[best], self.totals["community"][label_idx[best]]
            )
        ]
        target, current = (
            self.totals["community"][idx] for idx in (label_idx[best], self._home)
        )
        is_allowed = np.less if lower else np.greater
        best = best[is_allowed(target, current[vertex_idx[best]])]
        return self._placed(vertex_idx[best], label_idx[best])

    def links(self, scoring: Scoring, vertex_ids: list[int]) -> Arrays:
        """Return all candidate moves of ``vertex_ids``, with this block's partial ``link`` sums."""
        vertex_idx, label_idx, link_weight = self._candidates(scoring)
        is_requested = np.isin(self.vertices["vid"], vertex_ids)[vertex_idx]
        vertex_idx = vertex_idx[is_requested]
        label_idx = label_idx[is_requested]
        return (
            self._placed(vertex_idx, label_idx)
            | self._terms(vertex_idx, label_idx)
            | {"link": link_weight[is_requested]}
        )

    def standings(self) -> Arrays:
        """Return each vertex's current community, ``link`` weight to it and number of ``links``.

        For all other communities, ``rival`` is an upper bound on the link weight, and ``least``
        and ``most`` bound the total.
        """
        vertex_idx, label_idx, link_weight = self._links()
        vertex_count = len(self.own)
        is_internal = label_idx == self._home[vertex_idx]
        internal_weight = np.zeros(vertex_count, np.int64)
        max_external_weight = np.zeros(vertex_count, np.int64)
        internal_weight[vertex_idx[is_internal]] = link_weight[is_internal]
        np.maximum.at(
            max_external_weight, vertex_idx[~is_internal], link_weight[~is_internal]
        )
        return self._placed(np.arange(vertex_count), self._home) | {
            "link": internal_weight,
            "links": np.bincount(vertex_idx, minlength=vertex_count),
            "rival": max_external_weight,
            "least": np.full(vertex_count, self.totals["s_tot"].min()),
            "most": np.full(vertex_count, self.totals["s_tot"].max()),
        }

    def inner_weight(self) -> int:
        """Return the total weight of intra-community arcs."""
        is_internal = self.label[self.read] == self._home[self.reader]
        return int((self.w * is_internal).sum(dtype=np.int64))

    @property
    def _home(self) -> np.ndarray:
        return self.label[self.own]

    def _links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and summed arc weight of each (vertex, adjacent community) pair."""
        label_bits = len(self.totals["community"]).bit_length()
        arc_bits = len(self.w).bit_length()
        keys = self.reader.astype(np.int64) << label_bits | self.label[self.read]
        if len(self.own).bit_length() + label_bits + arc_bits < 64:
            # Pack the arc index into the key, since sort is several times faster than argsort.
            keys = keys << arc_bits | np.arange(len(keys))
            keys.sort()
            keys, order = keys >> arc_bits, keys & (2**arc_bits - 1)
        else:
            order = keys.argsort()
            keys = keys[order]
        run_ends = _find_run_ends(keys)
        link_weight = np.diff(self.w[order].cumsum(dtype=np.int64)[run_ends], prepend=0)
        keys = keys[run_ends]
        return keys >> label_bits, keys & (2**label_bits - 1), link_weight

    def _candidates(
        self, scoring: Scoring
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate links of each vertex.

        Unless ``by_weight`` is set, exclude its current community if the other members' total is 0.
        """
        vertex_idx, label_idx, link_weight = self._links()
        if scoring.by_weight:
            return vertex_idx, label_idx, link_weight
        is_singleton = self.totals["s_tot"][self._home] == self.vertices["k"]
        is_candidate = label_idx != np.where(is_singleton, self._home, -1)[vertex_idx]
        return (
            vertex_idx[is_candidate],
            label_idx[is_candidate],
            link_weight[is_candidate],
        )

    def _terms(self, vertex_idx: np.ndarray, label_idx: np.ndarray) -> Arrays:
        """Return the score terms: the ``weight_in`` bonus for staying and the other members' total."""
        internal_idx = np.flatnonzero(label_idx == self._home[vertex_idx])
        bonus = np.zeros(len(label_idx), np.int64)
        others_total = self.totals["s_tot"].astype(np.int64)[label_idx]
        bonus[internal_idx] = self.vertices["weight_in"][vertex_idx[internal_idx]]
        others_total[internal_idx] -= self.vertices["k"][vertex_idx[internal_idx]]
        return {"bonus": bonus, "others": others_total}

    def _placed(self, vertex_idx: np.ndarray, label_idx: np.ndarray) -> Arrays:
        origin = _take(self.totals, self._home[vertex_idx])
        origin_columns = {
            old: origin[new]
            for new, old in zip(TOTAL_COLUMNS, ORIGIN_COLUMNS, strict=True)
        }
        return (
            _take(self.vertices, vertex_idx)
            | _take(self.totals, label_idx)
            | origin_columns
        )


def _take(arrays: Arrays, indices: np.ndarray) -> Arrays:
    return {name: values[indices] for name, values in arrays.items()}


def _downcast(values: np.ndarray) -> np.ndarray:
    as_int32 = values.astype(np.int32)
    return as_int32 if np.array_equal(as_int32, values) else values


def _find_run_ends(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[keys[1:] != keys[:-1], len(keys) > 0])


def _find_group_maxima(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of the maximum values, including ties, in each run of equal ``groups``."""
    boundaries = np.r_[0, _find_run_ends(groups) + 1]
    maxima = np.maximum.reduceat(values, boundaries[:-1])
    return np.flatnonzero(values == maxima.repeat(np.diff(boundaries)))


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank, and the index of one occurrence of each distinct key."""
    unique_keys, ranks = np.unique(keys, return_inverse=True)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[ranks] = np.arange(len(keys))
    return ranks.astype(np.int32), unique_idx


def _intersect_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common keys in each of two sorted arrays."""
    if len(left) > len(right):
        return _intersect_indices(right, left)[::-1]
    positions = np.minimum(right.searchsorted(left), len(right) - 1)
    matched_idx = np.flatnonzero(right[positions] == left)
    return matched_idx, positions[matched_idx]


def _upsert(existing: Arrays, updates: Arrays, key: str) -> Arrays:
    combined = {name: np.r_[values, updates[name]] for name, values in existing.items()}
    order = combined[key].argsort(kind="stable")
    return _take(combined, order[_find_run_ends(combined[key][order])])
