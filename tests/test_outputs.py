"""Exports and stored tables of the jobs, on the smallest tables and made-up records."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from sitesift.jobs import alignments, outputs, reads, regions, sites
from sitesift.plans.paralog import ParalogAnalysis
from sitesift.sources.tables import SCHEMAS, Tables
from sitesift.storage import complete_writes


def test_vcf_columns_follow_the_samples_names(spark, sf0001):
    t = Tables(spark, sf0001)
    # The same calls, listed backwards at every other position.
    turned = t.target_calls.withColumn("calls", F.when(F.col("pos") % 2 == 0, F.reverse("calls")).otherwise(F.col("calls")))
    lines = []
    for calls in (t.target_calls, turned):
        a = ParalogAnalysis(spark, calls, t.control_calls, t.sample_sheet, t.bed_regions)
        header, body = outputs.vcf_lines(a)
        lines.append((header, sorted((r["rank"], r["line"]) for r in body.collect())))
    assert lines[0] == lines[1] and len(lines[0][1]) > 50
    names = lines[0][0][-1].split("\t")[9:]
    first = lines[0][1][0][1].split("\t")
    record = t.target_calls.where((F.col("chrom") == first[0]) & (F.col("pos") == int(first[1])) & ~F.col("info").contains("INDEL")).first()
    assert {n: c.split(":")[0] for n, c in zip(names, first[9:])} == {c["sample"]: c["gt"] for c in record.calls}


def test_exports_are_written_in_order(spark, sf0001, tmp_path):
    body = outputs.export_filtered_vcf(spark, sf0001, str(tmp_path / "vcf")).orderBy("rank").collect()
    parts = sorted((tmp_path / "vcf" / "body").glob("*.gz"))
    assert [line for p in parts for line in gzip.open(p, "rt").read().splitlines()] == [r.line for r in body]
    wide = outputs.export_site_matrices(spark, sf0001, str(tmp_path / "tsv")).count()
    read = spark.read.option("sep", "\t").option("header", True).csv(str(tmp_path / "tsv" / "mismap"))
    assert read.count() == wide and read.columns[:2] == ["CHROM", "POS"]


def test_a_rerun_of_a_job_adds_nothing(spark, sf0001, tmp_path):
    jobs = {sites.mismap_rate: "mismap", sites.singlecopy_thresholds: "thresholds", sites.ingest_site_calls: "sites",
            regions.ingest_intervals: "intervals", regions.ingest_sample_sheet: "libraries", reads.ingest_reads: "reads",
            alignments.ingest_alignments: "alignments", sites.paralog_filter_approx: "filtered_sites"}
    for job, name in jobs.items():
        out = str(tmp_path / job.__name__)
        counts = [job(spark, sf0001, out_dir=out).count() for _ in range(2)]
        assert counts[0] == counts[1] > 0 and len(complete_writes(spark, f"{out}/{name}")) == 1, name


def test_invalid_rows_are_kept_apart_with_a_reason(spark, tmp_path):
    rows = [("target", "c", 0, 9, None), ("target", "c", 9, 9, None), ("other", "c", 0, 9, None)]
    bed = spark.createDataFrame([(c, s, e, r, k) for k, c, s, e, r in rows], SCHEMAS["bed_regions"])
    bed.write.parquet(str(tmp_path / "bed_regions.parquet"))
    out = str(tmp_path / "out")
    assert regions.ingest_intervals(spark, str(tmp_path), out).count() == 1
    rejected = spark.read.parquet(complete_writes(spark, f"{out}/rejected_intervals")[0])
    assert {r.reason for r in rejected.collect()} == {"end <= start", "unknown kind"}


def test_trimmed_reads_are_written_as_fastq(spark, sf0001, tmp_path):
    kept = reads.prepare_reads(spark, sf0001, str(tmp_path)).collect()
    names = []
    for path in (tmp_path / "fastq").glob("fastq_id=*/route=*/*.gz"):
        lines = gzip.open(path, "rt").read().splitlines()
        names += [line[1:] for line in lines[::4]]
        assert all(len(s) == len(q) >= 100 for s, q in zip(lines[1::4], lines[3::4]))
    assert sorted(names) == sorted(r.read_name for r in kept)
