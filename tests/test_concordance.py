"""A planted swap of two tubes shows in the concordance of all library pairs."""

from __future__ import annotations

import random

import pytest

from sitesift.operators.concordance import library_pairs, library_types


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(1)
    own = {i: [rng.choice(["AA", "AG", "GG"]) for _ in range(40)] for i in "xyz"}
    # Made-up cohort: the control tubes of x and y are swapped; z's control library covers nothing.
    tubes = {"x-t": "x", "y-t": "y", "z-t": "z", "x-c": "y", "y-c": "x"}
    rows = [("c", p, lib, base, 30, 60) for lib, who in tubes.items() for p in range(40) for base in own[who][p] * 5]
    rows += [("c", p, "x-t", "T", 30, 60) for p in range(40)]  # one error in eleven bases
    rows += [("c", p, "z-c", "A", 30, 60) for p in range(40) for _ in range(7)]  # too few bases
    rows += [("c", 50, lib, "C", 30, 60) for lib in tubes for _ in range(9)]  # the same type everywhere
    rows += [("c", p, "y-t", "T", 10, 60) for p in range(40) for _ in range(30)]  # poor bases
    pile = spark.createDataFrame(rows, "chrom string, pos long, sample_id string, base string, baseq int, mapq int")
    targets, controls = ({f"{i}-{role}": i for i in "xyz"} for role in "tc")
    got = library_pairs(library_types(pile), targets, controls).collect()
    return own, {(r.target_sample, r.control_sample): r for r in got}


def test_swapped_tubes_match_each_other(pairs):
    own, got = pairs
    varied = sum(len({own[i][p] for i in "xyz"}) > 1 for p in range(40))
    assert len(got) == 9
    assert got["x-t", "y-c"][2:] == (False, varied, varied, 1.0, True)
    assert got["y-t", "x-c"].best_match and not got["x-t", "x-c"].best_match and got["x-t", "x-c"].same_individual
    same = sum(own["x"][p] == own["y"][p] and len({own[i][p] for i in "xyz"}) > 1 for p in range(40))
    assert (got["x-t", "x-c"].n_sites, got["x-t", "x-c"].n_same) == (varied, same)


def test_pairs_without_common_positions_have_a_row(pairs):
    _, got = pairs
    for t in ("x-t", "y-t", "z-t"):
        assert got[t, "z-c"][3:] == (0, 0, None, False)
