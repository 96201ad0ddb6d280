"""Tests for the grid order join against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from cabinpulse.llm import grid_blocks, grid_join, queries, queries_sql
from cabinpulse.llm.grid_join import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from cabinpulse.llm.workspace import Workspace
from cabinpulse.sources.scratch import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import min_component_ids
from tests.llm.corpora import (
    read_input_rows,
    sort_rows,
    query_rows,
    with_conflicting_columns,
)


def make_embeddings(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df).repartition(3)


def brute_force_components(rows, threshold):
    ids, edges = [vec_id for vec_id, _ in rows], []
    vectors = [np.array(vector or [], np.longdouble) for _, vector in rows]
    valid_nodes = [
        node for node, vec in enumerate(vectors) if np.isfinite(vec).all() and vec.any()
    ]
    for dim in {len(vectors[node]) for node in valid_nodes}:
        nodes = np.array([node for node in valid_nodes if len(vectors[node]) == dim])
        matrix = np.array([vectors[node] for node in nodes])
        sq_norms = (matrix * matrix).sum(axis=1)
        cosines = (matrix @ matrix.T / np.sqrt(np.outer(sq_norms, sq_norms))).astype(
            float
        )
        edges += nodes[np.argwhere(np.triu(cosines >= threshold, 1))].tolist()
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (ids[node], degrees[node], component, ids[node] == component)
        for node, component in enumerate(min_component_ids(ids, edges))
    )


def make_low_rank_vectors(n_vectors):
    """Generate 16-dimensional vectors close to a random three-dimensional subspace."""
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(16, 3))).Q.T
    vectors = rng.normal(size=(n_vectors, 3)) @ basis + 0.01 * rng.normal(
        size=(n_vectors, 16)
    )
    return vectors.tolist()


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(grid_join, "BLOCK_VECTORS", 24)
    monkeypatch.setattr(grid_join, "FAN_OUT", 4)
    monkeypatch.setattr(grid_blocks, "LEAF_VECTORS", 7)


def test_query_matches_brute_force_on_sample_dataset(spark, tables):
    rows = read_input_rows(tables("sf0.01"), "embeddings", ["vec_id", "embedding"])
    assert collect_sorted_rows(
        queries.embedding_groups(spark, tables("sf0.01"))
    ) == brute_force_components(rows, 0.9)
    assert query_rows(
        tables("sf0.01"), queries_sql.EMBEDDING_GROUPS
    ) == brute_force_components(rows, 0.9)


def test_multilevel_grid_with_duplicates_and_dense_cluster(
    spark, small_blocks, many_tasks
):
    vectors = make_low_rank_vectors(500)
    dense_cluster = (
        vectors[0] + 0.03 * np.random.default_rng(1).normal(size=(200, 16))
    ).tolist()
    rows = list(enumerate(vectors + dense_cluster + [vectors[1]] * 100))
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows), 0.99)
    ) == brute_force_components(rows, 0.99)


def test_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [np.nan] * 4,
        [np.inf, 1.0, 0.0, 0.0],
    ]
    valid = [[1, 0, 0, 0], [9, 3, 3, 1], [9, -3, -3, -1.001], [1, 0, 0], [2, 0, 0], [5]]
    extreme = [[0, 1e200, 0, 0], [0, 1e-200, 0, 0], [-1, 0, 0, 0]]
    rows = list(enumerate(valid + extreme + invalid * 2))
    rows += [(50, [0, 0, 1, 0])] * 2 + [
        (50, [0, 0, 0, 1]),
        (None, [0, 0, 0, 2]),
        (None, [-7]),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows))
    )
    assert actual == brute_force_components(rows, 0.9)
    assert {(1, 1, 0, False), (2, 0, 2, True), (7, 1, 6, False)} <= set(actual)


def test_distant_block_pairs_are_pruned(spark, small_blocks):
    points = make_embeddings(spark, list(enumerate(make_low_rank_vectors(2400))))
    points = points.selectExpr("vec_id AS node", "1L AS copies", "embedding AS vector")
    with Workspace(spark, "test") as workspace:
        blocks = grid_join.build_grid_blocks(
            points, compute_principal_axes(points, 3), 0.1, 24, workspace
        )
        assert (
            find_candidate_block_pairs(workspace.store(blocks), 0.1).count()
            < 0.25 * 100 * 101 / 2
        )


def test_evenly_distributed_vectors_are_joined_in_batches(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(grid_join, "SIDE_COMPONENTS", 2 * 24 * 8)
    monkeypatch.setattr(grid_join, "task_count", lambda _: 2)
    stored, store = [], Workspace.store
    monkeypatch.setattr(
        Workspace, "store", lambda *args: stored.append(args[1]) or store(*args)
    )
    rows = list(enumerate(np.random.default_rng(2).normal(size=(330, 8)).tolist()))
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows))
    ) == brute_force_components(rows, 0.9)
    # Each block pairs with most of the seven tile sides, but a batch shuffles only two replicas.
    assert sum(df.columns == ["a", "b", "n_links"] for df in stored) in (3, 4)


def test_blocks_are_replicated_per_tile_not_per_pair(spark):
    pairs = [(a, b) for b in range(32) for a in range(b + 1)]
    assert (
        grid_join.assign_blocks_to_tiles(
            create_local_dataframe(spark, pairs, "a long, b long"), 16
        ).count()
        == 2 * 32
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings(spark, [])).isEmpty()
