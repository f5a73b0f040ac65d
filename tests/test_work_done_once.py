"""Large tables are dealt out once, and per-site expressions are worked out once."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from sitesift.operators import alignments as al
from sitesift.operators import mismap as mm
from sitesift.operators.distinct import ROWS_PER_TASK, distinct_rows, tasks_for
from sitesift.operators.samples import Cohort, Individual
from sitesift.operators.sites import single_record_sites
from sitesift.sources.tables import SCHEMAS


def _plan(df, kind: str = "executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), kind)().toString()


def _calls(spark, *rows):
    return spark.createDataFrame([("c", pos, "A", ".", 50.0, "DP=9", [("t", gt, dp, 9, None), ("k", gt, dp, 9, None)])
                                  for pos, gt, dp in rows], SCHEMAS["target_calls"])


def _record(name: str, seq: str) -> tuple:
    return ("t", name, 0, "c", 1, 60, "4M", None, 0, 0, seq, "IIII")


def test_site_records_meet_after_one_shuffle_of_each_table(spark):
    target = _calls(spark, (1, "0/0", 5), (1, "0/0", 5), (2, "0/0", 5), (2, "0/1", 5))
    control = _calls(spark, (1, "0/0", 2))
    tasks = tasks_for(target, control)
    pairs = mm.pair_site_records(single_record_sites(target, tasks), single_record_sites(control, tasks))
    assert _plan(pairs).count("Exchange hashpartitioning") == 2
    assert [(r["pos"], r["in_target"]) for r in pairs.collect()] == [(1, True)]


def test_alignments_are_compared_after_one_shuffle(spark):
    aln = spark.createDataFrame([_record("r", "ACGT"), _record("r", "ACGT"), _record("r", "ACGA")], SCHEMAS["alignments"])
    by_read = al.usable(aln).withColumn("n", F.count("*").over(Window.partitionBy("sample_id", "read_id")))
    assert _plan(by_read).count("Exchange hashpartitioning") == 1
    assert [r["n"] for r in by_read.collect()] == [2, 2]


def test_depth_counts_records_that_differ_in_bases_only(spark):
    aln = spark.createDataFrame([_record("r", "ACGT"), _record("r", "ACGT"), _record("r", "ACGA")], SCHEMAS["alignments"])
    regions = spark.createDataFrame([("c", 0, 9)], "chrom string, start long, end long")
    assert {r["depth"] for r in al.site_depth(aln, regions, ["t"]).collect()} == {2}


def test_tasks_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range((cores + 2) * ROWS_PER_TASK)
    assert tasks_for(rows) == cores + 2
    assert distinct_rows(rows, "id").rdd.getNumPartitions() == cores + 2


def test_calls_of_a_site_are_looked_up_once(spark):
    sites = _calls(spark, (1, "0/1", 4)).withColumnRenamed("calls", "t_calls").selectExpr("*", "t_calls c_calls")
    site_mm = mm.site_mismap(sites, Cohort((Individual("i", "t", "k", 0.5),), ("t", "k")))
    assert _plan(site_mm, "analyzed").count("array_position(") == 2
    assert site_mm.first()["mm"][0]["mmct"] == 0.5
