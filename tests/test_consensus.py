"""Consensus sequences of made-up calls, and their FASTA files."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitesift.operators.consensus import fasta_lines, genotype_letter, window_sequences
from sitesift.sources.tables import SCHEMAS


def test_letters_and_files(spark):
    def site(pos, ref, alt, *calls):
        return ("c", pos, ref, alt, None, "", [(s, gt, dp, None, None) for s, gt, dp in calls])

    sites = spark.createDataFrame([
        site(2, "a", ".", ("L", "0/0", 5), ("M", "0|0", 0)), site(3, "A", "G,T", ("L", "2|1", None), ("M", "./1", 4)),
        site(4, "C", "CA", ("L", "0/1", 5), ("M", "0/0", 5)), site(21, "G", "C", ("M", "1/0", 9), ("X", "0/0", 9))], SCHEMAS["target_calls"])
    windows = spark.createDataFrame([("c", 1, 5), ("c", 21, 23)], "chrom string, window_pos_1 long, window_pos_2 long")
    seqs = window_sequences(sites, windows, ["L", "M"], 5)
    assert sorted((r.sample_id, r.window_pos_1, r.seq, r.n_called) for r in seqs.collect()) == [
        ("L", 1, "NAKNN", 2), ("L", 21, "NNN", 0), ("M", 1, "NNNCN", 1), ("M", 21, "SNN", 1)]
    lines = fasta_lines(seqs, 5).where("sample_id = 'M'").orderBy("chrom", "window_pos_1", "line").collect()
    assert [r.value for r in lines] == [">c", "NNNCN", "NNNNN", "NNNNN", "NNNNN", "SNN"]


def test_letters_of_odd_genotypes_are_looked_up(spark):
    # Made-up genotypes, some of them malformed.
    rows = [("0/1", 5, "A", "g", "R"), ("1|0", None, "A", "G", "R"), ("1/1", 5, "A", "G", "G"), ("1/2", 5, "A", "T,C", "Y"), ("0/0", 0, "A", "G", None),
            ("0/0/1", 5, "A", "G", None), ("0", 5, "A", "G", None), (None, 5, "A", "G", None), ("./0", 5, "A", "G", None), ("0/3", 5, "A", "G", None),
            ("0/1", 5, "AC", "", None), ("0/0", 5, "N", "G", None), ("0/0", 5, None, "G", None), ("0/0", 5, "A", None, None)]
    calls = spark.createDataFrame(rows, "gt string, dp int, ref string, alt string, want string")
    letters = calls.select("want", genotype_letter(F.struct("gt", "dp"), F.col("ref"), F.col("alt")).alias("letter"))
    assert "lambda" not in letters._jdf.queryExecution().analyzed().toString()
    assert [r.letter for r in letters.collect()] == [r.want for r in letters.collect()]
