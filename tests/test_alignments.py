"""Alignment operators against brute-force per-base walks over hand-built records.

The records are made up for the test. They cover soft clips, insertions,
deletions, skipped reference (N), = and X operations, overlapping mates,
every excluded flag, a repeated row, an unmapped record and a read that
crosses a region edge.
"""

from __future__ import annotations

import re

import pytest

from sitesift.operators import alignments as al
from sitesift.operators import intervals as iv
from sitesift.sources.tables import SCHEMAS

Q = "I"  # base quality 40


def rec(sample, read, flag, chrom, pos, cigar, seq, qual=None, mapq=60):
    return (sample, read, flag, chrom, pos, mapq, cigar, chrom, pos, 0, seq, qual or Q * len(seq))


ROWS = [
    rec("s1", "r1", 99, "c1", 5, "3S10M2I5M", "AAACCCCCGGGGGTTTTTGG"),
    rec("s1", "r1", 147, "c1", 12, "4M3D6M", "GGGGTTTTTT", qual="#IIII!IIII"),
    rec("s1", "r2", 0, "c1", 1, "5M100N5M", "ACGTACGTAC"),
    rec("s1", "r3", 0, "c1", 30, "4=1X5=", "CCCCACCCCC"),
    rec("s1", "r3", 0, "c1", 30, "4=1X5=", "CCCCACCCCC"),          # repeated row
    rec("s2", "r4", 4, None, 0, "*", "ACGT"),                       # unmapped
    rec("s2", "r5", 256, "c1", 10, "10M", "*", qual="*"),            # secondary
    rec("s2", "r6", 512, "c1", 10, "10M", "ACGTACGTAC"),            # QC fail
    rec("s2", "r7", 1024, "c1", 10, "10M", "ACGTACGTAC"),           # duplicate
    rec("s2", "r8", 1 | 64, "c1", 10, "10M", "ACGTACGTAC"),         # paired, not proper
    rec("s2", "r9", 2048, "c1", 38, "6M4H", "TTTTTT"),              # supplementary, crosses region end
    rec("s2", "r10", 0, "c2", 3, "6M", "GGGGGG"),
]
BED = [("c1", 0, 40, None, "target"), ("c1", 100, 120, None, "target"),
       ("c1", 8, 20, None, "control"), ("c1", 15, 25, None, "control"), ("c2", 0, 4, None, "control")]


def placed(row):
    """(position, read offset) of every base the record places on the reference."""
    out, rp, qp = [], row[4], 0
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", row[6]):
        n = int(n)
        if op in "M=X":
            out += [(rp + i, qp + i) for i in range(n)]
            rp += n
            qp += n
        elif op in "DN":
            rp += n
        elif op in "IS":
            qp += n
    return out


def inside(chrom, p, kind):
    return any(c == chrom and s < p <= e and k == kind for c, s, e, _, k in BED)


@pytest.fixture(scope="module")
def frames(spark):
    return (spark.createDataFrame(ROWS, SCHEMAS["alignments"]), spark.createDataFrame(BED, SCHEMAS["bed_regions"]))


def test_usable_spans(frames):
    aln, _ = frames
    got = {(r["read_id"], r["flag"]): (r["ref_span"], r["end_pos"]) for r in al.usable(aln).collect()}
    assert got[("r1", 99)] == (15, 19)
    assert got[("r1", 147)] == (13, 24)
    assert got[("r2", 0)] == (110, 110)
    assert ("r5", 256) not in got and ("r6", 512) not in got and ("r7", 1024) not in got
    assert ("r4", 4) not in got


def test_site_depth_equals_per_base_walk(frames):
    aln, bed = frames
    libs = ["s1", "s2", "s3"]
    got = {(r["chrom"], r["pos"], r["sample_id"]): r["depth"]
           for r in al.site_depth(aln, iv.regions_of_kind(bed, "control"), libs).collect()}
    counts = {}
    for row in set(ROWS):
        if row[2] & 0x704 or row[3] is None:
            continue
        for p, _ in placed(row):
            if inside(row[3], p, "control"):
                counts[(row[3], p, row[0])] = counts.get((row[3], p, row[0]), 0) + 1
    positions = {(c, p) for c, p, _ in counts}
    want = {(c, p, s): counts.get((c, p, s), 0) for c, p in positions for s in libs}
    assert got == want


def test_pileup_equals_brute_force(frames):
    aln, bed = frames
    got = {(r["sample_id"], r["chrom"], r["pos"], r["read_id"]): (r["flag"], r["base"], r["baseq"])
           for r in al.pileup(aln, iv.regions_of_kind(bed, "target")).collect()}
    best = {}
    for row in set(ROWS):
        f = row[2]
        if f & 0x704 or row[3] is None or (f & 1 and not f & 2):
            continue
        for p, off in placed(row):
            if not inside(row[3], p, "target") or off >= len(row[11]):
                continue
            bq = ord(row[11][off]) - 33
            if bq < 1:
                continue
            key = (row[0], row[3], p, row[1])
            cand = (bq, 1 if f & 0x40 else 0, -f, f, row[10][off].upper())
            if key not in best or cand > best[key]:
                best[key] = cand
    assert got == {k: (v[3], v[4], v[0]) for k, v in best.items()}
    # The overlapping mates of r1 are merged: one row per position.
    assert got[("s1", "c1", 12, "r1")][0] == 99


def test_alignments_in_regions_once(frames):
    aln, bed = frames
    recs = al.with_span(al.distinct_alignments(aln).filter("chrom is not null and cigar != '*'"))
    recs = recs.select("sample_id", "read_id", "flag", "chrom", "pos", "cigar", "end_pos")
    hits = iv.spans_in_regions(recs, iv.regions_of_kind(bed, "target"), bin_size=16).collect()
    keys = [(r["read_id"], r["flag"]) for r in hits]
    assert len(keys) == len(set(keys))
    assert ("r2", 0) in keys and ("r10", 0) not in keys and ("r9", 2048) in keys


def test_flagstat_counts(frames):
    aln, _ = frames
    fs = {(r["sample_id"], r["qc_passed"]): r for r in al.flagstat(aln).collect()}
    s2 = fs[("s2", True)]
    assert s2["total"] == 6 and s2["secondary"] == 1 and s2["supplementary"] == 1
    assert s2["duplicates"] == 1 and s2["mapped"] == 5 and s2["paired"] == 1
    assert fs[("s2", False)]["total"] == 1
    assert fs[("s1", True)]["total"] == 4


def test_sort_alignments_ranks_equal_a_full_sort(spark, sf001):
    from sitesift.jobs.alignments import sort_alignments
    from sitesift.sources.tables import Tables

    got = {(r["sample_id"], r["rank"]): (r["read_id"], r["flag"], r["chrom"], r["pos"])
           for r in sort_alignments(spark, sf001).collect()}
    rows = {tuple(r) for r in Tables(spark, sf001).alignments.collect()}
    by_sample = {}
    for r in rows:
        by_sample.setdefault(r[0], []).append(r)
    want = {}
    for sample, rs in by_sample.items():
        rs.sort(key=lambda r: (r[3] is None, r[3] or "", r[4], r[1], r[2], r[6]))
        for i, r in enumerate(rs, start=1):
            want[(sample, i)] = (r[1], r[2], r[3], r[4])
    assert got == want


def test_gather_sites_ranks_equal_a_full_sort(spark, sf001):
    from sitesift.jobs.sites import gather_sites
    from sitesift.sources.tables import Tables

    got = [(r["chrom"], r["pos"], r["is_indel"], r["ref"], r["alt"])
           for r in gather_sites(spark, sf001).orderBy("rank").collect()]
    distinct = {repr(r): r for r in Tables(spark, sf001).target_calls.collect()}.values()
    want = sorted((r["chrom"], r["pos"], "INDEL" in r["info"].split(";"), r["ref"], r["alt"]) for r in distinct)
    assert got == want
