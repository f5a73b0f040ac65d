"""Maximum-likelihood allele frequency against a dense brute-force grid."""

from __future__ import annotations

import math
import random

from sitesift.operators.frequency import ml_frequency


def loglik(pls, f):
    total = 0.0
    for pl in pls:
        lik = [10 ** (-x / 10) for x in pl]
        w = [(1 - f) ** 2, 2 * f * (1 - f), f ** 2]
        total += math.log(max(sum(a * b for a, b in zip(w, lik)), 1e-300))
    return total


def test_matches_dense_grid():
    rng = random.Random(9)
    for _ in range(20):
        pls = [[rng.choice([0, 3, 10, 30, 60]) for _ in range(3)] for _ in range(rng.randint(1, 12))]
        got = ml_frequency(pls)
        best = max((i / 20000 for i in range(20001)), key=lambda f: loglik(pls, f))
        assert loglik(pls, got) >= loglik(pls, best) - 1e-6


def test_clear_homozygous_and_heterozygous_sites():
    assert ml_frequency([[0, 60, 600]] * 8) < 1e-4
    assert ml_frequency([[600, 60, 0]] * 8) > 1 - 1e-4
    assert abs(ml_frequency([[60, 0, 60]] * 8) - 0.5) < 1e-3
    assert ml_frequency([]) is None
