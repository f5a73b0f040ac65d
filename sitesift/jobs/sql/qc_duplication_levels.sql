-- include: _reads
, k AS (SELECT fastq_id, mate, upper(substring(seq, 1, 50)) AS key, count(*) AS c FROM r GROUP BY ALL),
l AS (SELECT *, CASE WHEN c >= 10000 THEN '>10k' WHEN c >= 5000 THEN '>5k' WHEN c >= 1000 THEN '>1k'
                     WHEN c >= 500 THEN '>500' WHEN c >= 100 THEN '>100' WHEN c >= 50 THEN '>50'
                     WHEN c >= 10 THEN '>10' ELSE c::VARCHAR END AS level FROM k),
g AS (SELECT fastq_id, mate, level, count(*) AS keys, sum(c) AS reads FROM l GROUP BY ALL)
SELECT fastq_id, mate, level,
       keys * 100.0 / sum(keys) OVER (PARTITION BY fastq_id, mate) AS pct_distinct,
       reads * 100.0 / sum(reads) OVER (PARTITION BY fastq_id, mate) AS pct_total
FROM g
