WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads),
c AS (SELECT fastq_id, mate, length(regexp_replace(upper(seq), '[^GC]', '', 'g')) AS gc,
             length(regexp_replace(upper(seq), '[^ACGT]', '', 'g')) AS acgt FROM r)
SELECT fastq_id, mate, ((gc * 200 + acgt) // (acgt * 2))::INTEGER AS gc, count(*) AS n_reads
FROM c WHERE acgt > 0 GROUP BY ALL
