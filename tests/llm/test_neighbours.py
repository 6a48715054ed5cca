"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from shardmill.llm.jobs import nearest_vectors
from shardmill.llm.neighbours import build_index, find_nearest_neighbours
from tests.support.tables import read_table_rows


def brute_force(vectors, query_ids, k=5):
    ids = np.array(list(vectors))
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in map(np.array, vectors.values())]
    )
    expected = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        expected |= {
            (query_id, ids[i]): (rank, scores[i]) for rank, i in enumerate(top_k, 1)
        }
    return expected


def recall(rows, expected):
    hits = [row for row in rows if (row.query_id, row.vec_id) in expected]
    assert len(rows) == len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id][1], abs=1e-12)
        for row in hits
    )
    return len(hits) / len(expected)


def embeddings_frame(spark, rows):
    schema = "vec_id long, embedding array<double>, list int, row int"
    return spark.createDataFrame([(*row, 0, 0) for row in rows], schema)


def test_recall_on_sample_embeddings(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(input_dir, "embeddings")
    }
    expected = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0])
    assert recall(nearest_vectors(spark, input_dir).collect(), expected) >= 0.95


def test_sampled_index_probes_few_lists_and_splits_skewed_list(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 70))[rng.integers(40, size=9_000)] + rng.normal(
        size=(9_000, 70)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = embeddings_frame(spark, vectors.items())
    index = build_index(embeddings, sample_size=2_000)
    tile_sizes = [
        len(tile.vec_ids) // 8 for tile in index.tiles.select("vec_ids").collect()
    ]
    assert sum(tile_sizes) == 9_000 and max(tile_sizes) < 2_300 and index.probes < 9

    rows = (
        find_nearest_neighbours(index, embeddings.filter("vec_id % 50 = 0"), 5)
        .orderBy("rank")
        .collect()
    )
    assert recall(rows, brute_force(vectors, range(0, 9_000, 50))) >= 0.95
    assert [row.vec_id for row in rows if row.query_id == 0] == [3, 6, 9, 12, 15]
    assert [row.vec_id for row in rows if row.query_id == 150] == [0, 3, 6, 9, 12]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [1e300, 1e300]),
        (4, [2.0]),
        (2, [3.0, 0.0]),
        (2, [3.0, 0.0]),
    ]
    embeddings = embeddings_frame(
        spark,
        [
            *valid_rows,
            (None, [1.0, 0.0]),
            *zip(range(50, 350, 50), invalid_vectors, strict=True),
        ],
    )
    rows = (
        find_nearest_neighbours(
            build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), 5
        )
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (0, 1, 2, 1),
        (0, 2, 4, 1),
        (0, 3, 3, pytest.approx(0.5**0.5)),
        (0, 4, 1, -1),
    ]
