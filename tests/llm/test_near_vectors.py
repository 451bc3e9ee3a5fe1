"""Links and groups of embeddings against a full product of all vectors."""

import numpy as np

from riskframe.llm import near_vectors
from tests.llm.test_simhash import plain_groups


def brute_force(ids, vectors, threshold):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    groups = plain_groups([(ids[i], ids[j]) for i, j in zip(*np.nonzero(near))], ids)
    return {i: (int(n), groups[i]) for i, n in zip(ids, near.sum(axis=1))}


def test_links_match_brute_force_over_tiles(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([rng.normal(size=(150, 16)), centres[rng.integers(0, 12, 250)] + rng.normal(size=(250, 16)) * 0.2,
                              np.repeat(centres[:1], 60, axis=0)])
    vectors = vectors * rng.uniform(0.1, 50, (len(vectors), 1))
    vectors[-60:] = centres[0]
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id bigint, embedding array<double>")
    expected = brute_force(ids, vectors, 0.95)
    for size in (60 * 16 * 8, 1 << 20):
        found = near_vectors.near_vectors(table.repartition(3), tile_bytes=size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(ids)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 0.0]), (7, [1.0]), (8, [None, 1.0]),
            (9, []), (None, [1.0, 0.0]), (1, [1.0, 0.0]), (10, [1e300, 0.0]), (11, [0.0, -3.0])]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], "vec_id bigint, embedding array<double>, id string, v string")
    found = sorted((str(r.vec_id), r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect())
    assert found == sorted([("1", 3, 1), ("1", 3, 1), ("2", 3, 1), ("10", 3, 1), ("11", 0, 11), ("None", 0, None),
                            *[(str(i), 0, i) for i in (3, 4, 5, 6, 7, 8, 9)]])
    assert near_vectors.near_vectors(table.limit(0)).count() == 0
    assert near_vectors.near_vectors(table.where("vec_id in (3, 4)")).count() == 2


def test_vectors_of_each_length_meet_their_like(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 2.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [1.0, 0.01]), (7, [1.0])]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1), (2, 1, 2), (3, 1, 2), (4, 2, 4), (5, 2, 4), (6, 2, 4), (7, 0, 7)]


def test_vectors_that_share_their_leading_value(spark):
    """Plain directions, each slightly bent, have a few values on the first axis; no tile may take them all."""
    rng = np.random.default_rng(4)
    vectors = np.eye(6)[rng.integers(0, 6, 300)] * rng.uniform(1, 9, (300, 1))
    vectors[::3, 5] += 0.2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = near_vectors.near_vectors(table, threshold=0.99, tile_bytes=10 * 6 * 8).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == brute_force(range(300), vectors, 0.99)
