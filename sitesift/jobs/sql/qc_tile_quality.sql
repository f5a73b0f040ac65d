WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads
           WHERE len(string_split(read_name, ':')) >= 5),
b AS (SELECT fastq_id, mate, string_split(read_name, ':')[5] AS tile, i AS cycle,
             ascii(substring(qual, i, 1)) - 33 AS q
      FROM r, range(1, length(qual) + 1) t(i)),
t AS (SELECT fastq_id, mate, tile, cycle, sum(q) AS s, count(*) AS n FROM b GROUP BY ALL)
SELECT fastq_id, mate, tile, cycle::INTEGER AS cycle,
       s / n - sum(s) OVER (PARTITION BY fastq_id, mate, cycle) / sum(n) OVER (PARTITION BY fastq_id, mate, cycle)
       AS deviation
FROM t
