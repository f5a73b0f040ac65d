-- include: _reads
, h AS (SELECT fastq_id, mate, cycle, q, count(*) AS k FROM b GROUP BY ALL),
c AS (SELECT *, sum(k) OVER (PARTITION BY fastq_id, mate, cycle ORDER BY q) AS cum,
             sum(k) OVER (PARTITION BY fastq_id, mate, cycle) AS n FROM h)
SELECT fastq_id, mate, cycle::INTEGER AS cycle, max(n)::BIGINT AS n, sum(q * k) / max(n) AS mean_q,
       min(q) FILTER (WHERE cum * 100 >= n * 10)::INTEGER AS p10,
       min(q) FILTER (WHERE cum * 100 >= n * 25)::INTEGER AS p25,
       min(q) FILTER (WHERE cum * 100 >= n * 50)::INTEGER AS p50,
       min(q) FILTER (WHERE cum * 100 >= n * 75)::INTEGER AS p75,
       min(q) FILTER (WHERE cum * 100 >= n * 90)::INTEGER AS p90
FROM c GROUP BY fastq_id, mate, cycle
