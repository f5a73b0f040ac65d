"""Near-copies against a comparison of every pair of words."""

from __future__ import annotations

import random

import numpy as np

from sitesift.operators.near_copies import SPAN, candidates, near_copies

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def every_pair(contigs: dict[str, str], regions: list[tuple[str, int, int]]) -> set[tuple]:
    """Alike pairs of 100-base words, joined into runs one word at a time."""
    words = {c: [s[i:i + 100] for i in range(len(s) - 99)] for c, s in contigs.items()}
    inside = {(c, p) for c, a, b in regions for p in range(a, b)}
    alike = set()
    for other, texts in words.items():
        for strand in "+-":
            read = [t if strand == "+" else t.translate(COMPLEMENT)[::-1] for t in texts]
            codes = np.array([list(t.encode()) for t in read], np.uint8).reshape(-1, 100)
            proper = np.array([not set(t) - set("ACGT") for t in texts], bool)
            for c, p in inside:
                if p >= len(words[c]) or set(words[c][p]) - set("ACGT"):
                    continue
                near = (codes != np.array(list(words[c][p].encode()), np.uint8)).sum(axis=1) <= 5
                alike |= {(c, p, other, int(q), strand) for q in np.nonzero(near & proper)[0]
                          if (strand, c, p) != ("+", other, q)}
    rows = set()
    for c, p, other, q, strand in alike:
        step = 1 if strand == "+" else -1
        if (c, p - 1, other, q - step, strand) in alike:
            continue
        n = 0
        while (c, p + n + 1, other, q + step * (n + 1), strand) in alike:
            n += 1
        low = min(q, q + step * n)
        a, b = contigs[c][p:p + n + 100], contigs[other][low:low + n + 100]
        b = b if strand == "+" else b.translate(COMPLEMENT)[::-1]
        rows.add((c, p, p + n + 100, other, low, low + n + 100, strand,
                  round(sum(x == y for x, y in zip(a, b)) / len(a), 9)))
    return rows


def changed(rng: random.Random, seq: str, share: float) -> str:
    return "".join(rng.choice("ACGT") if rng.random() < share else c for c in seq)


def found(spark, contigs, regions, tile=170):
    tiles = [(c, i, s[i:i + tile]) for c, s in contigs.items() for i in range(0, len(s), tile)]
    result = near_copies(spark.createDataFrame(tiles, "chrom string, start long, seq string"),
                         spark.createDataFrame(regions, "chrom string, start long, end long"))
    rows = [(*r[:7], round(r.identity, 9)) for r in result.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_comparison_of_every_pair(spark):
    rng = random.Random(5)

    def bases(n):
        return "".join(rng.choices("ACGT", k=n))
    copy = bases(900)
    half = bases(80)
    contigs = {
        # A long copy over several stretches, one at the very start of a contig, and a run of one base.
        "a": bases(130) + copy + bases(60) + "A" * 104 + bases(50),
        "b": changed(rng, copy[200:800], 0.04) + bases(90) + copy[:450].translate(COMPLEMENT)[::-1],
        # Its own reverse complement, masked bases and a gap within a copy.
        "c": half + half.translate(COMPLEMENT)[::-1] + copy[:150] + copy[150:160].lower() + copy[160:290] + "N" + copy[291:420],
        "short": bases(60),
    }
    regions = [("a", 100, 700), ("a", 650, 1000), ("a", 1000, 1244), ("a", 100, 700), ("c", 0, 300), ("short", 0, 60)]
    expected = every_pair(contigs, regions)
    assert {r[6] for r in expected} == {"+", "-"} and len(expected) > 12
    assert found(spark, contigs, regions) == expected


def test_nothing_alike(spark):
    rng = random.Random(6)
    contigs = {"a": "".join(rng.choices("ACGT", k=700))}
    assert found(spark, contigs, [("a", 0, 700)]) == set()
    assert found(spark, contigs, []) == set()


def test_words_of_both_sides_are_shuffled(spark):
    """Spark takes words for as small as the stretches that hold them; no machine must hold all of them."""
    rng = random.Random(5)
    tiles = spark.createDataFrame([("a", 0, "".join(rng.choice("ACGT") for _ in range(1500)))], "chrom string, start long, seq string")
    stretches = spark.createDataFrame([("a", 0, 500, "".join(rng.choice("ACGT") for _ in range(SPAN)))],
                                      "chrom string, start long, words int, seq string")
    plan = candidates(stretches, tiles)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
