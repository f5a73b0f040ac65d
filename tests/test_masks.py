"""Runs of statuses equal a walk over every position."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from sitesift.operators.masks import status_runs

REGIONS = [("a", 3, 40), ("a", 40, 75), ("a", 60, 70), ("a", 90, 91), ("b", 0, 30), ("b", 0, 30), ("c", 7, 55)]


@pytest.mark.parametrize("bin_size", [1, 10, 1000])
def test_runs_equal_a_walk_over_positions(spark, bin_size):
    rng = random.Random(bin_size)
    sites = {(c, p): rng.choice("xxxy") for c in "abd" for p in range(1, 100) if rng.random() < 0.8}
    inside = sorted({(c, p) for c, s, e in REGIONS for p in range(s + 1, e + 1)})
    want = []
    # Neighbouring positions of one status have the same difference from their rank.
    for (c, status, _), run in groupby(enumerate(inside), lambda x: (x[1][0], sites.get(x[1], "-"), x[1][1] - x[0])):
        run = [p for _, (_, p) in run]
        want.append((c, run[0] - 1, run[-1], status))
    df = spark.createDataFrame([(*k, v) for k, v in sites.items()], "chrom string, pos long, status string")
    regions = spark.createDataFrame(REGIONS, "chrom string, start long, end long")
    got = status_runs(df, regions, "-", bin_size).collect()
    assert sorted(map(tuple, got)) == want
    assert status_runs(df.limit(0), regions, "-", bin_size).count() == 4
