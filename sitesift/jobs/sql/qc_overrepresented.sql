-- include: _reads
, k AS (SELECT fastq_id, mate, upper(substring(seq, 1, 50)) AS sequence, count(*) AS n_reads FROM r GROUP BY ALL),
t AS (SELECT fastq_id, mate, count(*) AS total FROM r GROUP BY ALL)
SELECT k.fastq_id, k.mate, sequence, n_reads, n_reads * 100.0 / total AS pct
FROM k JOIN t USING (fastq_id, mate) WHERE n_reads > total * 0.001
