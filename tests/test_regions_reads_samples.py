"""Region slicing and windows, read trimming and sample-sheet rules, against naive versions."""

from __future__ import annotations

import math

import pytest

from sitesift.functions.columns import ieee_divide
from sitesift.operators import intervals as iv
from sitesift.operators import reads as rd
from sitesift.operators.samples import libraries, library_sizes, unpaired_individuals
from sitesift.sources.tables import SCHEMAS

REGIONS = [("a", 0, 10, None, "target"), ("a", 5, 12, None, "target"), ("a", 12, 20, None, "target"),
           ("a", 30, 33, None, "target"), ("b", 0, 7, None, "target"), ("b", 0, 7, None, "target"),
           ("c", 2, 1, None, "target"), ("a", 3, 8, None, "bogus")]


def covered(rows):
    return {(c, p) for c, s, e, _, k in rows if k == "target" and e > s >= 0 for p in range(s + 1, e + 1)}


@pytest.fixture(scope="module")
def target(spark):
    bed = spark.createDataFrame(REGIONS, SCHEMAS["bed_regions"])
    return iv.regions_of_kind(bed, "target")


@pytest.mark.parametrize("n", [1, 3, 7, 40])
def test_split_intervals_cover_each_base_once(target, n):
    rows = iv.split_intervals(target, n).collect()
    bases = sorted(covered(REGIONS))              # (chrom, pos) in chrom then position order
    total = len(bases)
    s = math.ceil(total / n)
    want = {(c, p): b // s for b, (c, p) in enumerate(bases)}
    got = {}
    for r in rows:
        assert r["end"] > r["start"]
        assert r["shard_label"] == str(r["shard"]).zfill(len(str(n)))
        for p in range(r["start"] + 1, r["end"] + 1):
            assert (r["chrom"], p) not in got
            got[(r["chrom"], p)] = r["shard"]
    assert got == want


def test_make_windows(target):
    got = {(r["chrom"], r["window_pos_1"], r["window_pos_2"]) for r in iv.make_windows(target, 5).collect()}
    cov = covered(REGIONS)
    ends = {"a": 33, "b": 7}
    want = set()
    for c, end in ends.items():
        for k in range(0, end // 5 + 1):
            lo, hi = k * 5 + 1, min((k + 1) * 5, end)
            if any((c, p) in cov for p in range(lo, hi + 1)):
                want.add((c, lo, hi))
    assert got == want


def test_sites_in_regions_repeats_overlaps(spark, target):
    pts = spark.createDataFrame([("a", p) for p in range(0, 36)], "chrom string, pos bigint")
    got = sorted((r["pos"], r["region_start"]) for r in iv.sites_in_regions(pts, target, bin_size=4).collect())
    regs = {(c, s, e) for c, s, e, _, k in REGIONS if k == "target" and e > s}
    want = sorted((p, s) for c, s, e in regs if c == "a" for p in range(0, 36) if s < p <= e)
    assert got == want


def test_rank_contigs(target):
    got = [(r["chrom"], r["end"], r["rank"]) for r in iv.rank_contigs(target).orderBy("rank").collect()]
    assert got == [("a", 33, 1), ("b", 7, 2)]


# ------------------------------------------------------------------ trimming

def q(values):
    return "".join(chr(v + 33) for v in values)


@pytest.mark.parametrize("quals, expected", [
    ([30] * 10, (1, 10)),                          # nothing to trim
    ([2, 2] + [30] * 8 + [1], (3, 8)),             # leading and trailing below 3
    ([10, 10, 10, 10] + [30] * 6, (1, 0)),         # first window fails: read dropped
    ([30] * 6 + [10, 10, 10, 10], (1, 6)),         # first low window is 6-9 (sum 60 < 80); back-trim stops at 6 (q 30)
    ([30] * 5 + [10, 30, 10, 10, 10], (1, 7)),     # low window 6-9; trailing 9, 8 dropped, 7 (q 30) kept
    ([30] * 3, (1, 3)),                            # shorter than a window: one run, good
    ([15, 15, 15], (1, 0)),                        # shorter than a window: one run, bad
    ([2] * 5, (1, 0)),                             # nothing reaches leading quality
])
def test_trim_span(quals, expected):
    assert rd.trim_span(q(quals)) == expected


def test_quality_trim_routes_and_min_length(spark):
    # Made-up reads; mate 1 of p2 has a quality line starting with '@' (Q31).
    good, tail = q([31] * 100), q([31] * 99 + [2])
    rows = [("f", "p1/1", 1, "A" * 100, good), ("f", "p1/2", 2, "C" * 100, good),
            ("f", "p2/1", 1, "G" * 100, "@" * 100), ("f", "p2/2", 2, "T" * 100, tail),
            ("f", "p3/1", 1, "A" * 100, good)]
    reads = spark.createDataFrame(rows, SCHEMAS["fastq_reads"])
    out = {r["read_name"]: (r["route"], len(r["seq"]))
           for r in rd.route_trimmed(rd.quality_trim(reads)).collect()}
    assert out == {"p1/1": ("1P", 100), "p1/2": ("2P", 100), "p2/1": ("1U", 100), "p3/1": ("1U", 100)}
    summary = rd.trim_summary(rd.quality_trim(reads)).collect()[0]
    assert (summary["input_pairs"], summary["both_surviving"], summary["forward_only"]) == (2, 1, 1)


# -------------------------------------------------------------- sample sheet

SHEET = [
    ("L1", True, "ind 1", "ind 1-t", "a", "b", None, 300.0),
    ("L2", True, "ind 1", "ind 1-t", "a", "b", "x.bam", 300.0),
    ("L3", False, "ind 1", "ind 1-c", "a", "b", None, 0.0),
    ("L4", True, "ind2", "ind2-t", "a", "b", None, None),
    ("L5", False, "ind2", "ind2-c", "a", None, None, 50.0),
    ("L6", True, "ind3", "ind3-t", "a", "b", None, 10.0),
    ("L7", False, "ind3", "ind3-t", "a", "b", None, 10.0),
]


def test_libraries_and_rejections(spark):
    sheet = spark.createDataFrame(SHEET, SCHEMAS["sample_sheet"])
    acc, rej = libraries(sheet)
    a = {r["sample_id"]: r for r in acc.collect()}
    assert set(a) == {"ind_1-t", "ind_1-c", "ind2-t"}
    assert a["ind_1-t"]["n_lanes"] == 2 and a["ind_1-t"]["library_size"] == 300.0
    assert a["ind_1-t"]["fastq_ids"] == ["L1", "L2"] and a["ind_1-t"]["bam"] == "x.bam"
    assert a["ind_1-t"]["paired"] and not a["ind2-t"]["paired"]
    assert {r["sample_id"] for r in rej.collect()} == {"ind2-c", "ind3-t"}
    assert {r["individual_id"] for r in unpaired_individuals(acc).collect()} == {"ind2"}


def test_library_size_ratio_ieee(spark):
    sheet = spark.createDataFrame(SHEET, SCHEMAS["sample_sheet"])
    r = {x["individual_id"]: x["ratio"] for x in library_sizes(sheet).collect()}
    assert r["ind_1"] == math.inf
    assert r["ind2"] is None


def test_ieee_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    out = [x[0] for x in df.select(ieee_divide("a", "b")).collect()]
    assert out[0] == math.inf and math.isnan(out[1]) and out[2] == -math.inf and out[3] == 1.5 and out[4] is None

