"""Text readers: round trips through FASTA, FASTQ, VCF, SAM, BED and wide matrices.

All sequences, names and calls below are made up for the test.
"""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pytest

from sitesift.sources import text as tx



def _write(folder: Path, name: str, lines: list[str]) -> str:
    p = folder / name
    p.write_text("\n".join(lines) + "\n")
    return str(p)


@pytest.fixture(scope="module")
def folder():
    return Path(tempfile.mkdtemp(prefix="sitesift-text-"))


def test_fasta_to_tiles(spark, folder):
    rng = random.Random(3)
    contigs = {"chrA": "".join(rng.choice("ACGTacgtN") for _ in range(237)),
               "chrB": "".join(rng.choice("ACGT") for _ in range(61)),
               "chrC": "ACG"}
    lines = []
    for name, seq in contigs.items():
        lines.append(f">{name} made-up contig")
        lines += [seq[i:i + 60] for i in range(0, len(seq), 60)]
    path = _write(folder, "genome.fa", lines)
    got = {(r["chrom"], r["start"]): r["seq"] for r in tx.read_fasta(spark, path, tile=50).collect()}
    want = {(c, i): s[i:i + 50] for c, s in contigs.items() for i in range(0, len(s), 50)}
    assert got == want


def test_fastq_records(spark, folder):
    recs = [("A1:1:FC:1:1101:10:20/1", "ACGTN", "@@@@#"),   # quality line starts with '@'
            ("A1:1:FC:1:1101:10:21/1", "GGCC", "IIII"),
            ("A1:1:FC:1:1101:10:22/1", "T", "+")]
    lines = []
    for n, s, q in recs:
        lines += [f"@{n}", s, "+", q]
    path = _write(folder, "lane7_R1_001.fastq", lines)
    got = sorted((r["fastq_id"], r["read_name"], r["mate"], r["seq"], r["qual"])
                 for r in tx.read_fastq(spark, path).collect())
    assert got == sorted(("lane7", n, 1, s, q) for n, s, q in recs)


def test_vcf_round_trip(spark, folder):
    rows = [
        ("c1", 5, "A", ".", 40.5, "DP=10;MQ0F=0;MQ=60",
         [("S 1", "0/0", 4, 12, [0, 12, 120]), ("S2", "./.", None, None, None)]),
        ("c1", 6, "C", "T,G", None, "INDEL;IDV=2;DP=3",
         [("S 1", "0|1", 2, 5, [5, 0, 30, 9, 9, 9]), ("S2", "1/2", 0, None, None)]),
    ]
    lines = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS 1\tS2"]
    for c, p, ref, alt, qual, info, calls in rows:
        fmt = [":".join([gt, "." if dp is None else str(dp), "." if gq is None else str(gq),
                         "." if pl is None else ",".join(map(str, pl))]) for _, gt, dp, gq, pl in calls]
        lines.append("\t".join([c, str(p), ".", ref, alt, "." if qual is None else str(qual), ".", info,
                                "GT:DP:GQ:PL", *fmt]))
    path = _write(folder, "calls.vcf", lines)
    got = sorted(tx.read_vcf(spark, path).collect(), key=lambda r: r["pos"])
    for r, (c, p, ref, alt, qual, info, calls) in zip(got, rows):
        assert (r["chrom"], r["pos"], r["ref"], r["alt"], r["qual"], r["info"]) == (c, p, ref, alt, qual, info)
        assert [(x["sample"], x["gt"], x["dp"], x["gq"], x["pl"]) for x in r["calls"]] == \
            [(s, gt, dp, gq, pl) for s, gt, dp, gq, pl in calls]


def test_sam_records(spark, folder):
    lines = ["@HD\tVN:1.6", "@RG\tID:x\tSM:ind 9-t",
             "r1\t99\tc1\t10\t60\t4M\t=\t20\t14\tACGT\tIIII",
             "r2\t4\t*\t0\t0\t*\t*\t0\t0\tAC\tII"]
    got = {r["read_id"]: r for r in tx.read_sam(spark, _write(folder, "a.sam", lines)).collect()}
    assert got["r1"]["sample_id"] == "ind_9-t" and got["r1"]["mate_chrom"] == "c1" and got["r1"]["pos"] == 10
    assert got["r2"]["chrom"] is None and got["r2"]["mate_chrom"] is None


def test_bed_kinds(spark, folder):
    bed3 = tx.read_bed(spark, _write(folder, "t.bed", ["c1\t0\t8", "c2\t5\t9"]), "target").collect()
    assert sorted((r["chrom"], r["start"], r["end"]) for r in bed3) == [("c1", 0, 8), ("c2", 5, 9)]
    bed4 = tx.read_bed(spark, _write(folder, "s.bed", ["chrom\tstart\tend\tregion", "c1\t0\t4\tg1"]),
                       "singlecopy").collect()
    assert [(r["start"], r["end"], r["region"], r["kind"]) for r in bed4] == [(0, 4, "g1", "singlecopy")]
    il = tx.read_bed(spark, _write(folder, "x.interval_list", ["@HD\tVN:1.6", "c1\t1\t8\t+\t."]), "target").collect()
    assert [(r["start"], r["end"]) for r in il] == [(0, 8)]


def test_matrix_round_trip(spark, folder):
    path = _write(folder, "depth.tsv", ["CHROM\tPOS\tS1\tS2", "c1\t1\t10\t4", "c1\t2\tNA\t6"])
    long = tx.read_site_matrix(spark, path, "depth", value_type="int")
    got = sorted((r["pos"], r["sample_id"], r["depth"]) for r in long.collect())
    assert got == [(1, "S1", 10), (1, "S2", 4), (2, "S1", None), (2, "S2", 6)]
    wide = {r["POS"]: (r["S1"], r["S2"]) for r in tx.long_to_matrix(long, ["S1", "S2"], "depth").collect()}
    assert wide == {1: (10, 4), 2: (None, 6)}


def test_sheet_and_populations(spark, folder):
    sheet = tx.read_sample_sheet_csv(spark, _write(folder, "samples.csv", [
        "fastq_id,targetlib,individual_id,sample_id,fq1,fq2,bam,library_size",
        "A1,TRUE,A,A-target,a_1.fq.gz,a_2.fq.gz,,300"]))
    r = sheet.collect()[0]
    assert r["targetlib"] is True and r["library_size"] == 300.0 and r["bam"] is None
    pops = tx.read_populations_tsv(spark, _write(folder, "pops.txt", ["A target\tpop1"])).collect()
    assert [(p["sample_id"], p["pop"]) for p in pops] == [("A_target", "pop1")]



def test_line_numbers_across_many_blocks(spark, folder):
    lines = [f"line{i:05d}" for i in range(3000)]
    path = _write(folder, "many.txt", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {r["line_no"]: r["value"] for r in tx.numbered_lines(spark, path).collect()}
        fasta_lines = [">only"] + ["ACGT" * 15] * 40
        tiles = tx.read_fasta(spark, _write(folder, "split.fa", fasta_lines), tile=100).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == dict(enumerate(lines))
    seq = "ACGT" * 15 * 40
    assert {(r["start"], r["seq"]) for r in tiles} == {(i, seq[i:i + 100]) for i in range(0, len(seq), 100)}
