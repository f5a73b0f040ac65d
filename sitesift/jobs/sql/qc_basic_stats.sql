WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads),
c AS (SELECT *, length(regexp_replace(upper(seq), '[^GC]', '', 'g')) AS gc,
             length(regexp_replace(upper(seq), '[^ACGT]', '', 'g')) AS acgt FROM r)
SELECT fastq_id, mate, count(*) AS n_reads, sum(length(seq))::BIGINT AS n_bases,
       min(length(seq))::INTEGER AS min_len, max(length(seq))::INTEGER AS max_len,
       CASE WHEN sum(acgt) > 0 THEN sum(gc) * 100.0 / sum(acgt) END AS gc_percent
FROM c GROUP BY fastq_id, mate
