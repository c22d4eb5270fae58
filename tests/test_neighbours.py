"""Test nearest neighbour recall against brute force on tables much larger than the block size."""

import numpy as np
import pytest

from matchmill.operators.neighbours import nearest_neighbours
from tests.compare import to_tuples, work_done


@pytest.mark.parametrize(
    ("size", "block_size", "least_recall"), [(4_000, 32, 0.9), (48, 6, 1.0)]
)
def test_nearest_neighbours_meet_minimum_recall(spark, size, block_size, least_recall):
    weights = np.random.default_rng(0).multinomial(8, np.full(60, 1 / 60), size)
    rows = [
        (n, [(int(index), int(row[index])) for index in np.flatnonzero(row)])
        for n, row in enumerate(weights)
    ]
    profiles_df = spark.createDataFrame(
        rows, "id long, profile array<struct<feature int, weight long>>"
    )
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(size)

    actual = sorted(
        to_tuples(nearest_neighbours(profiles_df, 5, block_size=block_size))
    )
    assert [row[:2] for row in actual] == [
        (n, rank) for n in range(size) for rank in range(1, 6)
    ]
    ids, _, neighbours, similarity = map(np.array, zip(*actual))
    assert len(set(zip(ids, neighbours))) == len(actual) and np.allclose(
        similarity, cosines[ids, neighbours]
    )
    assert (similarity >= np.sort(cosines)[ids, -5] - 1e-12).mean() >= least_recall


def test_shuffle_size_is_bounded_with_small_block_size(spark):
    weights = np.random.default_rng(0).multinomial(8, np.full(60, 1 / 60), 4_000)
    rows = [
        (n, [(int(index), int(row[index])) for index in np.flatnonzero(row)])
        for n, row in enumerate(weights)
    ]
    profiles_df = spark.createDataFrame(
        rows, "id long, profile array<struct<feature int, weight long>>"
    )
    with work_done(spark) as metrics:
        assert len(
            nearest_neighbours(profiles_df, 5, block_size=8).toArrow()
        ) == 5 * len(rows)
    assert metrics.bytes_shuffled < 4_000 * len(rows)
