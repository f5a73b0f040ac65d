-- include: _reads
SELECT fastq_id, mate, cycle::INTEGER AS cycle,
       count(*) FILTER (WHERE base = 'A') * 100.0 / count(*) AS pct_a,
       count(*) FILTER (WHERE base = 'C') * 100.0 / count(*) AS pct_c,
       count(*) FILTER (WHERE base = 'G') * 100.0 / count(*) AS pct_g,
       count(*) FILTER (WHERE base = 'T') * 100.0 / count(*) AS pct_t
FROM b WHERE base IN ('A', 'C', 'G', 'T') GROUP BY ALL
