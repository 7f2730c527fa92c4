"""Spherical-cap filters: what they find, and how full they get."""

import numpy as np
import pytest

from candlekit.llm.similar_vectors import LEAST_FILTERS, passed_filters


def _unit(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [16, 64, 768])
@pytest.mark.parametrize("count", [64, 450])
def test_pairs_at_the_threshold_share_a_filter(dimensions, count):
    rng = np.random.default_rng(5)
    a = _unit(rng.standard_normal((1000, dimensions)))
    other = rng.standard_normal((1000, dimensions))
    other = _unit(other - (other * a).sum(1, keepdims=True) * a)
    b = 0.93 * a + (1 - 0.93 ** 2) ** 0.5 * other
    met = [len(np.intersect1d(p, q)) > 0 for p, q in zip(passed_filters(a, count), passed_filters(b, count))]
    assert np.mean(met) > 0.99


def test_best_filters_equal_a_search_of_all():
    from candlekit.llm.similar_vectors import code_words
    unit = _unit(np.random.default_rng(6).standard_normal((50, 32)))
    first, second = code_words(32, 64)
    for row, found in zip(unit, passed_filters(unit, 64)):
        inner = ((first @ row[:16])[:, None] + second @ row[16:]).ravel()
        assert len(found) >= LEAST_FILTERS
        assert set(found) == set(np.argsort(-inner)[:len(found)])


def test_compared_pairs_grow_with_the_rows():
    rng = np.random.default_rng(7)
    compared = []
    for rows in (20_480, 81_920):
        found = np.concatenate(passed_filters(_unit(rng.standard_normal((rows, 64))), round((rows / 5) ** 0.5)))
        full = np.bincount(found)
        compared.append((full * (full - 1) / 2).sum())
    assert compared[1] < 6 * compared[0]
