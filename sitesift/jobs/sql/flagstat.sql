WITH a AS (SELECT DISTINCT * FROM alignments),
f AS (
    SELECT *, (flag & 256) = 0 AND (flag & 2048) = 0 AS prim, (flag & 4) = 0 AS mapped,
           (flag & 256) = 0 AND (flag & 2048) = 0 AND (flag & 1) <> 0 AS pe
    FROM a)
SELECT sample_id, (flag & 512) = 0 AS qc_passed,
       count(*) AS total,
       count(*) FILTER (WHERE prim) AS primary_total,
       count(*) FILTER (WHERE (flag & 256) <> 0) AS secondary,
       count(*) FILTER (WHERE (flag & 2048) <> 0) AS supplementary,
       count(*) FILTER (WHERE (flag & 1024) <> 0) AS duplicates,
       count(*) FILTER (WHERE prim AND (flag & 1024) <> 0) AS primary_duplicates,
       count(*) FILTER (WHERE mapped) AS mapped,
       count(*) FILTER (WHERE prim AND mapped) AS primary_mapped,
       count(*) FILTER (WHERE pe) AS paired,
       count(*) FILTER (WHERE pe AND (flag & 64) <> 0) AS read1,
       count(*) FILTER (WHERE pe AND (flag & 128) <> 0) AS read2,
       count(*) FILTER (WHERE pe AND (flag & 2) <> 0 AND mapped) AS properly_paired,
       count(*) FILTER (WHERE pe AND mapped AND (flag & 8) = 0) AS both_mapped,
       count(*) FILTER (WHERE pe AND mapped AND (flag & 8) <> 0) AS singletons,
       count(*) FILTER (WHERE pe AND mapped AND (flag & 8) = 0 AND mate_chrom <> chrom AND mate_chrom <> '=') AS mate_other_chrom,
       count(*) FILTER (WHERE pe AND mapped AND (flag & 8) = 0 AND mate_chrom <> chrom AND mate_chrom <> '=' AND mapq >= 5) AS mate_other_chrom_q5
FROM f GROUP BY sample_id, (flag & 512) = 0
