"""Per-shard approximate nearest neighbour (ANN) index built from random-projection trees.

Each node projects its vectors onto the line through two random members and splits at the median,
so trees are balanced and can be stored in heap layout. Search is best-first over a priority queue
shared by all trees and ordered by the query's distance to each node's cell. Candidates from the
visited leaves are then reranked by exact distance.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

_CALIBRATION_QUERIES = 32


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a forest of ``trees`` with at most ``leaf_size`` distinct vectors per leaf.

    Each forest is calibrated against brute force to find how many leaves a search must visit to
    reach ``target_recall`` on the nearest ``neighbours``. Clustered data needs few leaves, while
    uniform data needs many.
    """

    trees: int = 16
    leaf_size: int = 64
    neighbours: int = 10
    target_recall: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Random-projection forest over deduplicated ``vectors``.

    Vector ``i`` maps to the ascending ids ``ids[starts[i] : starts[i + 1]]``. ``normals`` and
    ``offsets`` define the splitting hyperplanes by tree and node, and ``orders`` holds each tree's
    vector indices in leaf order. ``budget`` is the number of leaves to visit per search.
    """

    vectors: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    orders: np.ndarray
    budget: int

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> Forest:
        """Build an index from at least one vector. The result is independent of row order."""
        distinct, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        rng = np.random.default_rng(settings.seed)
        depth = max(0, math.ceil(math.log2(len(distinct) / max(settings.leaf_size, 2))))
        trees = [_grow_tree(distinct, depth, rng) for _ in range(settings.trees)]
        normals, offsets, orders = map(np.array, zip(*trees, strict=True))
        ids = ids[np.lexsort((ids, inverse))]
        starts = np.r_[0, np.cumsum(counts)]
        forest = cls(distinct, ids, starts, normals, offsets, orders, budget=0)
        return replace(forest, budget=forest._leaves_needed(settings, rng))

    def to_bytes(self) -> bytes:
        """Serialize the forest for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        """Deserialize a forest written by :meth:`to_bytes`."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"budget": int(arrays["budget"])})

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact distances of the top ``k`` candidates; ties go to the smaller id."""
        leaves = self._leaves_near(query)
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[np.concatenate(list(islice(leaves, self.budget)))] = True
        while is_candidate.sum() < min(k + 1, len(self.vectors)):
            is_candidate[next(leaves)] = True

        candidates = np.flatnonzero(is_candidate)
        distances = _distances(self.vectors[candidates], query)
        is_top = distances <= np.sort(distances)[: k + 1][-1]
        groups = [
            self.ids[self.starts[i] : self.starts[i + 1]][: k + 1]
            for i in candidates[is_top]
        ]
        ids = np.concatenate(groups)
        distances = np.repeat(distances[is_top], list(map(len, groups)))
        order = np.lexsort((ids, distances))
        order = order[ids[order] != exclude_id][:k]
        return ids[order], distances[order]

    def _leaves_near(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all leaves, ordered by the sum of squared margins of the hyperplanes crossed."""
        n_trees, n_internal = self.offsets.shape
        bounds = _split_offsets(len(self.vectors), n_internal + 1)
        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_internal:
                margin = float(
                    self.normals[tree, node].dot(query) - self.offsets[tree, node]
                )
                near, far = (2, 1) if margin > 0 else (1, 2)
                heapq.heappush(queue, (cost + margin * margin, tree, 2 * node + far))
                node = 2 * node + near
            yield self.orders[
                tree, bounds[node - n_internal] : bounds[node - n_internal + 1]
            ]

    def _leaves_needed(self, settings: ForestSettings, rng: np.random.Generator) -> int:
        """Estimate the leaf budget for the target recall, using sampled vectors as queries."""
        hit_ranks = [1]
        for query_idx in rng.permutation(len(self.vectors))[:_CALIBRATION_QUERIES]:
            query = self.vectors[query_idx].astype(np.float64)
            nearest = np.argsort(_distances(self.vectors, query))[
                1 : settings.neighbours + 1
            ]
            missing = set(nearest.tolist())
            for rank, leaf in enumerate(self._leaves_near(query), start=1):
                found = missing.intersection(leaf.tolist())
                hit_ranks += [rank] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            settings.trees, math.ceil(np.quantile(hit_ranks, settings.target_recall))
        )


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _split_offsets(size: int, n_parts: int) -> list[int]:
    return [size * part // n_parts for part in range(n_parts + 1)]


def _grow_tree(
    vectors: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    normals = np.zeros((2**depth - 1, vectors.shape[1]))
    offsets = np.zeros(len(normals))
    order = np.arange(len(vectors), dtype=np.int32)
    for level in range(depth):
        bounds = _split_offsets(len(vectors), 2 ** (level + 1))
        for i in range(2**level):
            start, mid, end = bounds[2 * i : 2 * i + 3]
            members = vectors[order[start:end]].astype(np.float64)
            pivot_a, pivot_b = members[rng.choice(len(members), 2, replace=False)]
            node = 2**level - 1 + i
            normals[node] = (pivot_a - pivot_b) / (
                np.linalg.norm(pivot_a - pivot_b) or 1
            )
            projections = members @ normals[node]
            sorted_idx = np.argsort(projections, kind="stable")
            order[start:end] = order[start:end][sorted_idx]
            offsets[node] = projections[
                sorted_idx[mid - start - 1 : mid - start + 1]
            ].mean()
    return normals, offsets, order
