"""Depths from the edges of blocks, and mates that overlap, on a few made-up records."""

from __future__ import annotations

from sitesift.operators import alignments
from sitesift.operators.alignments import DEPTH_BIN, pileup, site_depth
from sitesift.operators.intervals import BIN_SIZE
from sitesift.sources.tables import SCHEMAS


def _records(spark, rows):
    """(sample, read, flag, pos, cigar, seq, qual) as alignments on one contig."""
    return spark.createDataFrame([(s, r, f, "c", p, 60, cigar, "c", 0, 0, seq, qual) for s, r, f, p, cigar, seq, qual in rows], SCHEMAS["alignments"])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_depth_over_bin_edges_and_without_shuffling_positions(spark):
    at = DEPTH_BIN - 3
    aln = _records(spark, [("a", "x", 0, at, "4M2D4M", "ACGTACGT", "I" * 8), ("b", "y", 0, at + 2, "3M", "ACG", "III"), ("a", "z", 0, at + 2, "1M", "A", "I")])
    regions = spark.createDataFrame([("c", at, at + 8), ("c", at + 5, at + 20)], "chrom string, start long, end long")
    depth = site_depth(aln, regions, ["a", "b", "none"])
    assert "explode(sequence(" not in _plan(depth).split("Exchange", 1)[1]
    want = {}
    for name, places in (("a", [*range(at, at + 4), *range(at + 6, at + 10), at + 2]), ("b", range(at + 2, at + 5))):
        for p in places:
            if p > at:
                want.setdefault(p, {"a": 0, "b": 0, "none": 0})[name] += 1
    assert sorted((r["pos"], r["sample_id"], r["depth"]) for r in depth.collect()) == sorted((p, s, n) for p, d in want.items() for s, n in d.items())


def test_the_better_base_of_two_mates_counts_and_only_larger_groups_are_sorted(spark):
    aln = _records(spark, [
        ("a", "x", 0x43, 1, "2M1D3M", "AAAAA", "IIIII"), ("a", "x", 0x83, 2, "1M1I4M", "CCCCCC", "IIJ#JI"),
        ("a", "three", 0x43, 1, "1M", "A", "I"), ("a", "three", 0x83, 1, "1M", "C", "J"), ("a", "three", 0x843, 1, "1M", "G", "I")])
    pile = pileup(aln, spark.createDataFrame([("c", 0, 50)], "chrom string, start long, end long"))
    got = sorted((r["read_id"], r["pos"], r["base"]) for r in pile.collect())
    # Read 1 wins ties; position 3, deleted in read 1, comes from read 2.
    assert got == [("three", 1, "C"), ("x", 1, "A"), ("x", 2, "A"), ("x", 3, "C"), ("x", 4, "A"), ("x", 5, "C"), ("x", 6, "A")]
    assert "> 2)" in _plan(pile)


def test_a_pileup_has_more_tasks_for_more_bases(spark, monkeypatch):
    monkeypatch.setattr(alignments, "BASES_PER_TASK", 10)
    aln = _records(spark, [("a", f"r{k}", 0, k + 1, "8M", "ACGTACGT", "I" * 8) for k in range(40)])
    pile = alignments.pileup(aln, spark.createDataFrame([("c", 0, 50)], "chrom string, start long, end long"))
    assert "rangepartitioning" in _plan(pile) and ", 32), REPARTITION_BY_NUM" in _plan(pile)
    assert pile.count() == 40 * 8


def test_a_pileup_shuffles_only_records_that_reach_into_the_regions(spark, monkeypatch):
    monkeypatch.setattr(alignments, "BASES_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    edge = BIN_SIZE - 2
    aln = _records(spark, [
        ("a", "x", 0x43, edge, "4M", "AAAA", "IIII"), ("a", "x", 0x43, edge, "4M", "AAAA", "IIII"), ("a", "x", 0x83, edge + 1, "4M", "CCCC", "JIII"),
        ("a", "x", 0x843, 9, "4M", "GGGG", "IIII"), ("a", "gap", 0, edge - 9, "2M30N2M", "TTTT", "IIII"), ("a", "none", 0, edge, "*", "GGGG", "IIII"),
        *(("a", f"far{k}", 0, 50, "4M", "GGGG", "IIII") for k in range(9 * cores))])
    pile = pileup(aln, spark.createDataFrame([("c", edge - 1, edge + 6), ("c", edge, edge + 9)], "chrom string, start long, end long"))
    # Four records near the regions; as they cross a bin edge, their 16 bases count twice here.
    assert f", {max(cores, 32)}), REPARTITION_BY_NUM" in _plan(pile)
    got = sorted((r["read_id"], r["pos"] - edge, r["base"]) for r in pile.collect())
    assert got == [("x", 0, "A"), ("x", 1, "C"), ("x", 2, "A"), ("x", 3, "A"), ("x", 4, "C")]
