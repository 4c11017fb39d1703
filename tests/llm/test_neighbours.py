"""Tests for nearest neighbour search against brute force."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from ordermill.llm import neighbours
from ordermill.llm.lsh import HashTables
from ordermill.llm.neighbours import IndexConfig, find_nearest_neighbours
from ordermill.llm.queries import nearest_embeddings
from tests.llm.corpus import sample_rows, with_colliding_columns
from tests.support import make_df, rows_of

VECTORS_DDL = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def search(spark, matrix, k, config=IndexConfig()):
    vectors = make_df(spark, VECTORS_DDL, list(enumerate(matrix.tolist())))
    return rows_of(
        find_nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k, config)
    )


def check_and_compute_recall(results, matrix, k):
    """Validate ranks and scores, and return recall@k."""
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    queries, hits = range(0, len(matrix), 50), 0
    assert [row[:2] for row in results] == list(product(queries, range(1, k + 1)))
    for i, query in enumerate(queries):
        cosines = (normalized * normalized[query]).sum(axis=1)
        cosines[query] = -2
        top_k = [(-score, vec_id) for *_, vec_id, score in results[i * k : (i + 1) * k]]
        assert top_k == sorted(set(top_k))
        assert all(
            math.isclose(-score, cosines[vec_id], abs_tol=1e-14)
            for score, vec_id in top_k
        )
        hits += len(
            {vec_id for _, vec_id in top_k} & {*np.argsort(-cosines, kind="stable")[:k]}
        )
    return hits / len(results)


@pytest.fixture
def clustered():
    rng = np.random.default_rng(1)
    return np.repeat(rng.normal(size=(150, 24)), 20, 0) + 0.1 * rng.normal(
        size=(3_000, 24)
    )


def test_probes_are_ordered_by_cost():
    tables = replace(
        HashTables.draw(dimensions=6, tables=1, projections=4, seed=0), width=0.7
    )
    vector = np.random.default_rng(2).normal(size=(1, 6))
    position = (
        tables.directions[0] @ vector[0] / np.linalg.norm(vector) / 0.7
        + tables.shifts[0]
    )

    def probe_cost(steps):
        return sum(
            {-1: x, 0: 0, 1: 1 - x}[step] ** 2 for step, x in zip(steps, position % 1)
        )

    perturbations = np.array(sorted(product((-1, 0, 1), repeat=4), key=probe_cost)[:20])
    expected = tables.buckets(vector)[0, 0] + perturbations @ tables.weights[0]
    assert tables.probes(vector, 20)[0, 0].tolist() == expected.tolist()


def test_clustered_search_scans_small_fraction_of_index(spark, clustered):
    assert check_and_compute_recall(search(spark, clustered, 5), clustered, 5) >= 0.9
    vectors = make_df(spark, VECTORS_DDL, list(enumerate(clustered.tolist()))).toDF(
        "id", "vector"
    )
    tables = neighbours._fit_tables(vectors, 24, 5, IndexConfig())
    buckets = tables.buckets(clustered)
    probes = tables.probes(clustered[::50], IndexConfig.probes)
    assert (
        np.mean([np.isin(buckets, probed).any(axis=1).mean() for probed in probes])
        < 0.02
    )


def test_hot_bucket_is_fully_searched_and_ties_break_by_smallest_id(
    spark, clustered, monkeypatch
):
    clustered[::3] = clustered[0]
    baseline = search(spark, clustered, 5)
    assert [row[2] for row in baseline if row[0] in (0, 150)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]
    for name, value in {
        "_TILE_VECTORS": 64,
        "_TILE_QUERIES": 4,
        "_CELL_ROWS": 500,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    assert search(spark, clustered, 5) == baseline


def test_queries_with_too_few_candidates_fall_back_to_brute_force(spark):
    matrix = np.random.default_rng(3).normal(size=(300, 16))
    assert (
        check_and_compute_recall(
            search(spark, matrix, 3, IndexConfig(recall=0)), matrix, 3
        )
        == 1
    )


def test_invalid_vectors_are_excluded(spark):
    valid = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3e200, 4e200]), (2, [-1e-300, 0.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid, (2, [5.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    vectors = with_colliding_columns(
        make_df(spark, VECTORS_DDL, rows), "id", "vector", "rank", "score"
    )
    result = find_nearest_neighbours(vectors.filter("vec_id NOT IN (1, 2)"), vectors, 5)
    assert rows_of(result) == [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, -1)]


@pytest.mark.parametrize(("queries", "candidates"), [(0, 0), (0, 2), (2, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_other_candidates(
    spark, queries, candidates
):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0])]
    input_dfs = (
        make_df(spark, VECTORS_DDL, rows[:count]) for count in (queries, candidates)
    )
    assert find_nearest_neighbours(*input_dfs, 5).collect() == []


@pytest.mark.parametrize("data", ["sample_data", "large_sample_data"])
def test_recall_on_sample_embeddings(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = sorted(sample_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        check_and_compute_recall(
            rows_of(nearest_embeddings(spark, data_dir)), matrix, 5
        )
        >= 0.9
    )
