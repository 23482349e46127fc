"""Vector codes against plain k-means in whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from lastmile.llm.vector_codes import CellSearch, encode_vectors, fit_codebooks, whole_steps

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_nearest(points, codebook):
    distances = ((points[:, None] - codebook[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_codes(vectors, parts, entries, rounds):
    books, codes, errors = [], [], 0
    for points in np.split(np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64), parts, axis=1):
        book = points[:entries].copy()
        for _ in range(rounds):
            nearest, _ = brute_nearest(points, book)
            for entry in set(nearest):
                book[entry] = points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        nearest, distances = brute_nearest(points, book)
        books.append(book)
        codes.append(nearest)
        errors = errors + distances
    return np.array(books), np.array(codes).T.tolist(), errors.tolist()


def some_vectors(rows, dims, seed=1):
    """Clusters of vectors with exact ties and values far outside the usual range."""
    draw = np.random.default_rng(seed)
    vectors = (draw.normal(0, 0.3, (12, dims))[draw.integers(0, 12, rows)] + draw.normal(0, 0.05, (rows, dims))).astype(np.float32)
    vectors[rows // 2 : rows // 2 + 20] = vectors[3]
    vectors[-3:] *= 50
    return vectors.tolist()


def coded(spark, rows, **settings):
    table = spark.createDataFrame(rows, SCHEMA)
    books = fit_codebooks(table, **settings)
    return books, {row["id"]: (row["codes"], row["error"]) for row in encode_vectors(table, books).collect()}


def test_codes_equal_plain_k_means(spark):
    vectors = some_vectors(700, 16)
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    books, found = coded(spark, rows[::-1], entries=32, rounds=3)
    expected_books, codes, errors = brute_codes(vectors, 4, 32, 3)
    assert (books == expected_books).all()
    assert found == {n: (code, error) for n, (code, error) in enumerate(zip(codes, errors))}


@pytest.mark.parametrize("spread", [10, 300, 5_000])
def test_cell_search_equals_a_full_search(spread):
    draw = np.random.default_rng(spread)
    points, codebook = draw.integers(-spread, spread, (900, 4)), draw.integers(-spread, spread, (64, 4))
    search = CellSearch(codebook)
    for _ in range(2):
        found, distances = search.nearest(points)
        expected, least = brute_nearest(points, codebook)
        assert (found == expected).all() and (distances == least).all()


def test_cells_leave_out_far_entries():
    codebook = np.array([[0, 0], [5, 5], [900, 900], [-900, 0]])
    search = CellSearch(codebook)
    search.nearest(np.array([[3, 3], [4, 1]]))
    assert [found.tolist() for found in search.memo.values()] == [[0, 1]]


def test_odd_vectors(spark):
    usual = [(n, [n / 8, 0.5, -0.25, 1.0], None) for n in range(6)]
    odd = [
        (10, None, 1), (11, [0.1, None, 0.2, 0.3], 1), (12, [float("nan")] * 4, 1), (13, [float("inf"), 0.0, 0.0, 0.0], 1),
        (14, [], 1), (15, [0.5, 0.5], 1), (None, [3e38, -3e38, 0.0, 0.0], 1), (3, [3 / 8, 0.5, -0.25, 1.0], 1),
    ]
    _, found = coded(spark, usual + odd, entries=256)
    assert set(found) == {*range(6), 15, None}
    assert found[15] == (None, None)
    assert found[2] == ([2, 0, 0, 0], 0)


def test_length_that_parts_cannot_share(spark):
    vectors = some_vectors(50, 6)
    _, found = coded(spark, [(n, vector, 1) for n, vector in enumerate(vectors)], entries=8, rounds=2)
    padded = [[*vector, 0.0, 0.0] for vector in vectors]
    _, codes, errors = brute_codes(padded, 4, 8, 2)
    assert found == {n: (code, error) for n, (code, error) in enumerate(zip(codes, errors))}


def test_steps_round_down():
    assert whole_steps(np.array([0.00098, -0.00001, 1.0]), 3).tolist() == [1, -1, 1024]


def test_empty_table(spark):
    books, found = coded(spark, [])
    assert books.size == 0 and found == {}
