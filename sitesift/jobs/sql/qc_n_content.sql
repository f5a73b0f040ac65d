-- include: _reads
SELECT fastq_id, mate, cycle::INTEGER AS cycle, count(*) FILTER (WHERE base = 'N') * 100.0 / count(*) AS pct_n
FROM b GROUP BY ALL
