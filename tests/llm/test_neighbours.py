"""Tests for approximate nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from kith.llm import queries
from kith.llm.forest import Forest, ForestSettings
from kith.llm.neighbours import build_index, measure_recall, nearest_neighbours
from kith.runtime.session import create_small_dataframe
from tests.helpers import assert_rows, collect_rows, read_table_rows
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_ids, k=10):
    return [
        (query_id, rank, vec_id, distance)
        for query_id, query in dict(rows).items()
        if query_id in query_ids
        for candidates in [
            [
                (math.dist(query, v), i)
                for i, v in rows
                if i != query_id and len(v) == len(query)
            ]
        ]
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], start=1)
    ]


def recall(actual, expected):
    return len(
        {(q, i) for q, _, i, _ in actual} & {(q, i) for q, _, i, _ in expected}
    ) / len(expected)


def test_recall_across_multiple_shards_and_blocks(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(6000, 24)).tolist()))
    vectors = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors, shard_values=50_000)
    query_vectors = vectors.filter("vec_id % 100 = 0")
    assert index.count() == 3
    actual = collect_rows(nearest_neighbours(index, query_vectors, block_values=500))
    assert all(
        score == pytest.approx(math.dist(rows[q][1], rows[i][1]))
        for q, _, i, score in actual
    )
    measured_recall = recall(actual, brute_force_knn(rows, range(0, 6000, 100)))
    assert measured_recall >= 0.95
    assert measure_recall(index, query_vectors) == pytest.approx(measured_recall)


def test_clustered_vectors_need_smaller_leaf_budget():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(4000, 32))
    clustered = noise * 0.05 + rng.normal(size=(100, 32))[rng.integers(100, size=4000)]
    clustered_budget, noise_budget = (
        Forest.build(np.arange(4000), v, ForestSettings()).budget
        for v in (clustered, noise)
    )
    assert clustered_budget == ForestSettings.trees < noise_budget / 2


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    valid_rows = [(n, [1.0, 1.0]) for n in range(300)] + [
        (400 + n, [float(n), 5.0]) for n in range(9)
    ]
    valid_rows += [
        (500, [4.0, 6.0]),
        (500, [4.0, 6.0]),
        (-600, [1.0, 2.0, 3.0]),
        (601, [0.0, 0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = (
        valid_rows
        + [(700 + n, vector) for n, vector in enumerate(invalid_vectors)]
        + [(None, [1.0, 1.0])]
    )
    vectors = add_conflicting_columns(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA),
        "score",
        "part",
        "dimensions",
    )
    query_ids = [3, 299, 404, -600, *range(700, 706)]
    actual = nearest_neighbours(
        build_index(vectors, shard_values=200), vectors[vectors.vec_id.isin(query_ids)]
    )
    assert_rows(actual, brute_force_knn(valid_rows, query_ids))


def test_empty_or_single_vector_input_has_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
        assert nearest_neighbours(build_index(vectors), vectors).count() == 0


def test_recall_on_sample_embeddings(spark, social_dir):
    rows = read_table_rows(social_dir, "embeddings", ["vec_id", "embedding"])
    expected = brute_force_knn(
        rows, {vec_id for vec_id, _ in rows if vec_id % 100 == 0}
    )
    assert (
        recall(collect_rows(queries.embedding_neighbours(spark, social_dir)), expected)
        >= 0.9
    )
