"""Naive pure-Python reference implementations of the library's iterative algorithms."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fractions import Fraction


def build_adjacency(edges):
    """Return an adjacency map ``weights[a][b]`` over all endpoints, counting self-loops twice."""
    weights = defaultdict(Counter)
    for a, b, w in edges:
        weights[a][b] += w
        weights[b][a] += w
    return dict(weights)


def neighbor_sets(edges):
    return {
        vid: set(neighbors) - {vid} for vid, neighbors in build_adjacency(edges).items()
    }


@dataclass
class Level:
    """Louvain local-moving state. ``trace`` records (moved, communities, q_full) per cycle."""

    edges: list
    labels: dict = field(default_factory=dict)
    weight_in: dict = field(default_factory=dict)

    def __post_init__(self):
        self.around = build_adjacency(self.edges)
        self.labels = {vid: vid for vid in self.around} | self.labels
        self.weight_in = dict.fromkeys(self.labels, 0) | self.weight_in
        self.k = {
            v: self.weight_in[v] + sum(self.around.get(v, {}).values())
            for v in self.labels
        }
        self.m = sum(self.k.values())
        self.moved, self.trace = {}, []

    def totals(self):
        totals = Counter()
        for vid, label in self.labels.items():
            totals[label] += self.k[vid]
        return totals

    def links(self, vid):
        links = Counter()
        for nbr, w in self.around.get(vid, {}).items():
            links[self.labels[nbr]] += w
        return links

    def inner(self, vid):
        return self.weight_in[vid] + self.links(vid)[self.labels[vid]]

    def shares(self):
        totals = self.totals()
        return {
            vid: Fraction(
                self.m * self.inner(vid) - self.k[vid] * totals[label], self.m**2
            )
            for vid, label in self.labels.items()
        }

    def q(self):
        return sum(
            max(share, 0) for vid, share in self.shares().items() if vid in self.around
        )

    def q_full(self):
        return sum(self.shares().values())

    def cycle(self, select_label, movable, totals):
        self.moved = {}
        for vid in movable:
            label, k = self.labels[vid], self.k[vid]
            scores = {
                c: self.m * link - k * totals[c] for c, link in self.links(vid).items()
            }
            if label in scores:
                others_degree = totals[label] - k
                scores[label] = (
                    self.m * self.inner(vid) - k * others_degree if others_degree else 0
                )
            score, best_label = max(
                (score, community) for community, score in scores.items()
            )
            if score > 0 and select_label(label, best_label) != label:
                self.moved[vid] = best_label
        self.labels = self.labels | self.moved
        self.trace.append(
            (len(self.moved), len(set(self.labels.values())), float(self.q_full()))
        )
        return len(self.moved)

    def run(self, min_progress=1, max_stalls=1, movable=None, zero_first_totals=False):
        movable = [vid for vid in self.around if movable is None or vid in movable]
        prev_moves = stalls = 0
        while self.m > 0:
            first_totals = (
                Counter() if zero_first_totals and not self.trace else self.totals()
            )
            moves = self.cycle(min, movable, first_totals)
            moves += self.cycle(max, movable, self.totals())
            stalls += moves >= prev_moves - min_progress
            prev_moves = moves
            if not moves or stalls > max_stalls:
                break
        return self

    def collapsed(self):
        weight_in, pair_weights = Counter(), Counter()
        for vid, label in self.labels.items():
            weight_in[label] += self.inner(vid)
        for a, b, w in self.edges:
            pair_weights[tuple(sorted((self.labels[a], self.labels[b])))] += w
        edges = [(a, b, w) for (a, b), w in pair_weights.items() if a != b]
        return Level(edges, {label: label for label in weight_in}, dict(weight_in))

    def records(self):
        totals = self.totals()
        return [
            (
                v,
                c,
                totals[c],
                self.weight_in[v],
                self.k[v] - self.weight_in[v],
                v in self.moved,
            )
            for v, c in self.labels.items()
        ]


def merge_edges(edges):
    weights = Counter()
    for a, b, w in edges:
        weights[a, b] += w
    return [(a, b, w) for (a, b), w in weights.items()]


def compute_levels(edges, min_progress=1, min_pairs=3, zero_totals=False):
    levels = [Level(merge_edges(edges)).run(min_progress)]
    prev_q = -1
    while len(levels[-1].trace) >= 2 * min_pairs and levels[-1].q() > prev_q + Fraction(
        1, 1000
    ):
        prev_q = levels[-1].q()
        levels.append(
            levels[-1].collapsed().run(min_progress, zero_first_totals=zero_totals)
        )
    return levels


def label_paths(levels):
    paths = {vid: [label] for vid, label in levels[0].labels.items()}
    for level in levels[1:]:
        paths = {vid: [*path, level.labels[path[-1]]] for vid, path in paths.items()}
    return paths


def find_components(edges):
    adjacency, components = build_adjacency(edges), {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (vid := stack.pop()) not in components:
                components[vid] = root
                stack += adjacency[vid]
    return components


def split_communities(edges, labels):
    internal_edges = [(a, b, w) for a, b, w in edges if labels[a] == labels[b]]
    return find_components(internal_edges + [(vid, vid, 0) for vid in labels])


def core(edges, min_neighbors):
    neighbors = neighbor_sets(edges)
    members = set(neighbors)
    while to_prune := {
        vid for vid in members if len(neighbors[vid] & members) < min_neighbors
    }:
        members -= to_prune
    return members


def build_positive_adjacency(edges):
    return {
        vid: {nbr: w for nbr, w in neighbors.items() if w > 0 and nbr != vid}
        for vid, neighbors in build_adjacency(edges).items()
    }


def propagate_labels(edges):
    adjacency = build_positive_adjacency(edges)
    labels = {vid: vid for vid in adjacency}
    for select_label in [min, max] * 5:
        prev_labels = dict(labels)
        for vid, neighbors in adjacency.items():
            votes = Counter()
            for nbr, w in neighbors.items():
                votes[prev_labels[nbr]] += w
            if votes:
                labels[vid] = select_label(
                    prev_labels[vid], max((w, c) for c, w in votes.items())[1]
                )
    return labels


def compute_member_ranks(edges, labels):
    adjacency = build_positive_adjacency(
        [(a, b, w * (labels[a] == labels[b])) for a, b, w in edges]
    )
    sizes = Counter(labels[vid] for vid in adjacency)
    scores = {vid: 1 / sizes[labels[vid]] for vid in adjacency}
    for _ in range(20):
        contributions, dangling_mass = Counter(), Counter()
        for vid, neighbors in adjacency.items():
            if not neighbors:
                dangling_mass[labels[vid]] += scores[vid]
            for nbr, w in neighbors.items():
                contributions[nbr] += scores[vid] * w / sum(neighbors.values())
        scores = {
            v: (0.15 + 0.85 * dangling_mass[labels[v]]) / sizes[labels[v]]
            + 0.85 * contributions[v]
            for v in adjacency
        }
    return scores
