"""A two-individual cohort built by hand, checked against values worked out on paper.

Individuals A and B (population pop1); target region ctg1 [0, 8), single-copy
region ctg1 [0, 4). Library sizes 300/200 and 100/200 give ratios 1.5 and 0.5.
Odd rows: a duplicated record, an indel record sharing a position with a SNP,
a repeated target region line and a control library spread over two lanes.
"""

from __future__ import annotations

import pytest
from sitesift.plans.paralog import FilterParams, MissingThresholdError, ParalogAnalysis
from sitesift.sources.tables import SCHEMAS

INFO = "DP=30;MQ0F=0;MQ=60"


def call(sample, gt, dp):
    return {"sample": sample, "gt": gt, "dp": dp, "gq": 30, "pl": [0, 30, 300]}


def target_record(pos, ref, alt, a, b, info=INFO):
    return {"chrom": "ctg1", "pos": pos, "ref": ref, "alt": alt, "qual": 50.0, "info": info,
            "calls": [call("A-target", a[0], a[1]), call("B-target", b[0], b[1])]}


def control_record(pos, a_dp, b_dp):
    return {"chrom": "ctg1", "pos": pos, "ref": "A", "alt": ".", "qual": 50.0, "info": INFO,
            "calls": [call("A-control", "0/0", a_dp), call("B-control", "0/0", b_dp)]}


TARGET = [
    target_record(1, "A", ".", ("0/0", 10), ("0/0", 4)),
    target_record(2, "C", "T", ("0/1", 12), ("0/0", 6)),
    target_record(2, "C", "CT", ("0/1", 12), ("0/0", 6), info="INDEL;IDV=3;IMF=0.2;" + INFO),
    target_record(3, "G", ".", ("0/0", 20), ("0/0", 8)),
    target_record(5, "T", "A", ("0/1", 22), ("0/1", 13)),
    target_record(5, "T", "A", ("0/1", 22), ("0/1", 13)),
    target_record(6, "A", ".", ("0/0", 40), ("0/0", 30)),
    target_record(7, "C", ".", ("0/0", 2), ("./.", 0)),
    target_record(8, "G", ".", ("./.", 0), ("0/0", 5)),
]
CONTROL = [control_record(3, 4, 0), control_record(4, 0, 3), control_record(7, 4, 0)]
SHEET = [
    ("A1", True, "A", "A-target", "a1_1.fq", "a1_2.fq", None, 300.0),
    ("A2", False, "A", "A-control", "a2_1.fq", "a2_2.fq", None, 200.0),
    ("B1", True, "B", "B-target", "b1_1.fq", "b1_2.fq", None, 100.0),
    ("B2", False, "B", "B-control", "b2_1.fq", "b2_2.fq", None, 200.0),
    ("B3", False, "B", "B-control", "b3_1.fq", "b3_2.fq", None, 200.0),
]
BED = [("ctg1", 0, 8, None, "target"), ("ctg1", 0, 8, None, "target"), ("ctg1", 0, 4, "g1", "singlecopy")]


@pytest.fixture(scope="module")
def analysis(spark):
    t = spark.createDataFrame(TARGET, SCHEMAS["target_calls"])
    c = spark.createDataFrame(CONTROL, SCHEMAS["control_calls"])
    sheet = spark.createDataFrame(SHEET, SCHEMAS["sample_sheet"])
    bed = spark.createDataFrame(BED, SCHEMAS["bed_regions"])
    return ParalogAnalysis(spark, t, c, sheet, bed)


def by_site(df, col):
    return {(r["pos"]): r[col] for r in df.collect()}


def test_mmct_and_mean(analysis):
    mm = {(r["pos"], r["individual_id"]): r["mmct"] for r in analysis.mismap().collect()}
    assert mm[(3, "A")] == pytest.approx(0.3)
    assert mm[(3, "B")] == 0
    assert mm[(4, "A")] == 0 and mm[(4, "B")] == 1          # 0/0 and x/0
    assert mm[(7, "A")] == pytest.approx(3.0)                # not capped at 1
    mean = by_site(analysis.mean_mismap(), "mmmct")
    assert mean == pytest.approx({1: 0, 2: 0, 3: 0.15, 4: 0.5, 5: 0, 6: 0, 7: 1.5, 8: 0})


def test_thresholds(analysis):
    thr = {r["individual_id"]: (r["n_sites"], r["median_gdepth"], r["max_gdepth"])
           for r in analysis.thresholds().collect()}
    assert thr == {"A": (2, 11.0, 22.0), "B": (3, 6.0, 12.0)}


def test_ndp(analysis):
    assert by_site(analysis.depth_pass_count(), "ndp") == {1: 2, 2: 2, 3: 2, 5: 1, 6: 0, 7: 1, 8: 1}


def test_filtered_sites(analysis):
    kept = analysis.filtered().orderBy("pos").collect()
    assert [r["pos"] for r in kept] == [1, 2, 5]
    assert [r["site_class"] for r in kept] == ["invariant", "variant", "variant"]


def test_annotated_call_mmct_follows_call_order(analysis):
    ann = {r["pos"]: r["call_mmct"] for r in analysis.annotated().collect()}
    assert ann[3] == pytest.approx([0.3, 0.0])
    assert ann[7] == pytest.approx([3.0, 0.0])


def test_missing_threshold_fails_naming_individual(spark):
    # B's only single-copy site is mismapped, so B has no clean site.
    t = spark.createDataFrame([target_record(1, "A", ".", ("0/0", 10), ("0/0", 4))], SCHEMAS["target_calls"])
    c = spark.createDataFrame([control_record(1, 0, 3)], SCHEMAS["control_calls"])
    sheet = spark.createDataFrame(SHEET, SCHEMAS["sample_sheet"])
    bed = spark.createDataFrame(BED, SCHEMAS["bed_regions"])
    a = ParalogAnalysis(spark, t, c, sheet, bed, params=FilterParams())
    with pytest.raises(MissingThresholdError, match="B"):
        a.depth_pass_count()


def test_positive_threshold_lets_ratio_matter(spark, analysis):
    t = analysis.target_calls
    a = ParalogAnalysis(spark, t, analysis.control_calls, analysis.sheet, analysis.bed,
                        params=FilterParams(max_mmmct=0.2, min_call_rate=0.0))
    kept = sorted(r["pos"] for r in a.filtered().select("pos").collect())
    # Site 3 (MMMCT 0.15) now passes; site 7 (1.5) still fails; 6 fails NDP.
    assert 3 in kept and 7 not in kept and 6 not in kept



def test_fused_basic_filter_equals_split_and_union(spark, sf001):
    from pyspark.sql import functions as F

    from sitesift.operators.sites import basic_filter_pass, single_record_sites, with_allele_stats
    from sitesift.sources.tables import Tables

    s = with_allele_stats(single_record_sites(Tables(spark, sf001).target_calls))
    fused = {(r["chrom"], r["pos"]) for r in s.filter(basic_filter_pass()).select("chrom", "pos").collect()}
    invariant = s.filter((F.col("site_class") == "invariant") & (F.col("call_rate") >= 0.8))
    variant = s.filter((F.col("site_class") == "variant") & (F.col("call_rate") >= 0.8) & (F.col("qual") >= 30))
    union = invariant.select("chrom", "pos").unionByName(variant.select("chrom", "pos"))
    assert {(r["chrom"], r["pos"]) for r in union.collect()} == fused
    assert invariant.join(variant, ["chrom", "pos"]).count() == 0


def test_select_and_rename_libraries(spark):
    from sitesift.operators.samples import rename_samples, select_libraries

    sheet = spark.createDataFrame(SHEET, SCHEMAS["sample_sheet"])
    df = spark.createDataFrame([("A-target",), ("A-control",), ("Z-x",)], "sample_id string")
    assert {r["sample_id"] for r in select_libraries(df, sheet, "control").collect()} == {"A-control"}
    assert {r["sample_id"] for r in select_libraries(df, sheet).collect()} == {"A-target", "A-control"}
    recs = spark.createDataFrame(TARGET[:1], SCHEMAS["target_calls"])
    renamed = rename_samples(recs, {"A-target": "ind A target"}).collect()[0]["calls"]
    assert [c["sample"] for c in renamed] == ["ind A target", "B-target"]
