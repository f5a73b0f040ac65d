"""Readers keep each file's own header apart; all records here are made up for the tests."""

from __future__ import annotations

import pytest

from sitesift.operators.reads import trim_summary
from sitesift.operators.samples import collect_cohort
from sitesift.sources.text import read_fastq, read_sam, read_sample_sheet_csv, read_vcf


def test_each_vcf_file_names_its_own_samples(spark, tmp_path):
    for name, samples, pos in (("a", "S1\tS2", 5), ("b", "S3\tS4", 9)):
        (tmp_path / f"{name}.vcf").write_text(
            "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t" + samples
            + f"\nc1\t{pos}\t.\tA\tT\t9\tPASS\tDP=3\tGT:DP\t0/1:3\t./.:.\n")
    rows = {r.pos: [(c.sample, c.gt, c.dp) for c in r.calls] for r in read_vcf(spark, str(tmp_path)).collect()}
    assert rows == {5: [("S1", "0/1", 3), ("S2", "./.", None)], 9: [("S3", "0/1", 3), ("S4", "./.", None)]}


def test_each_record_has_its_read_groups_sample(spark, tmp_path):
    record = "r{}\t0\tc1\t5\t60\t4M\t*\t0\t0\tACGT\tIIII{}\n"
    (tmp_path / "a.sam").write_text("@RG\tID:1\tSM:A-x\n" + record.format(1, "") + record.format(2, "\tRG:Z:1"))
    (tmp_path / "b.sam").write_text("@RG\tID:1\tSM:B-x\n@RG\tID:2\tSM:C-x\n" + record.format(3, "\tRG:Z:2")
                                    + record.format(4, "\tRG:Z:1") + record.format(5, ""))
    assert {r.read_id: r.sample_id for r in read_sam(spark, str(tmp_path)).collect()} == {
        "r1": "A-x", "r2": "A-x", "r3": "C-x", "r4": "B-x", "r5": None}


def test_sheet_columns_go_by_name(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text("targetlib,individual_id,sample_id,fastq_id,fq1,fq2\nTRUE,A,A-x,L1,a_1.fq,a_2.fq\n")
    row = read_sample_sheet_csv(spark, str(path)).first()
    assert (row.fastq_id, row.targetlib, row.sample_id, row.library_size) == ("L1", True, "A-x", None)
    path.write_text("targetlib,individual_id\nTRUE,A\n")
    with pytest.raises(ValueError, match="fastq_id"):
        read_sample_sheet_csv(spark, str(path))


def test_mate_two_without_a_suffix(spark, tmp_path):
    (tmp_path / "L1_R1.fastq").write_text("@r1 1:N:0:A\nAC\n+\nII\n")
    (tmp_path / "L1_R2.fastq").write_text("@r1\nGT\n+\nII\n")
    (tmp_path / "L2.fastq").write_text("@r2 2:N:0:A\nGG\n+\nII\n")
    got = {(r.fastq_id, r.read_name, r.mate, r.seq) for r in read_fastq(spark, str(tmp_path)).collect()}
    assert got == {("L1", "r1", 1, "AC"), ("L1", "r1", 2, "GT"), ("L2", "r2", 2, "GG")}


def test_two_libraries_of_one_role_are_an_error(spark):
    sheet = spark.createDataFrame(
        [("L1", True, "A", "A-x", "", "", None, 1.0), ("L2", True, "A", "A-y", "", "", None, 1.0)],
        "fastq_id string, targetlib boolean, individual_id string, sample_id string, fq1 string, fq2 string,"
        " bam string, library_size double")
    with pytest.raises(ValueError, match="individual A has two target libraries"):
        collect_cohort(sheet)


def test_lane_of_orphans_keeps_its_row(spark):
    reads = spark.createDataFrame([("L1", "r1", 1, True), ("L2", "r2", 1, True), ("L2", "r2", 2, False)],
                                  "fastq_id string, read_name string, mate int, survives boolean")
    rows = {r.fastq_id: (r.input_pairs, r.forward_only, r.both_pct) for r in trim_summary(reads).collect()}
    assert rows == {"L1": (0, 0, None), "L2": (1, 1, 0.0)}
