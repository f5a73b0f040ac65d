WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads WHERE mate IN (1, 2)),
p AS (SELECT *, regexp_replace(read_name, '/[12]$', '') AS pair_name FROM r),
g AS (SELECT fastq_id, pair_name, count(*) FILTER (WHERE mate = 1) AS n1, count(*) FILTER (WHERE mate = 2) AS n2,
             max(seq) FILTER (WHERE mate = 1) AS seq1, max(qual) FILTER (WHERE mate = 1) AS qual1,
             max(seq) FILTER (WHERE mate = 2) AS seq2, max(qual) FILTER (WHERE mate = 2) AS qual2
      FROM p GROUP BY ALL)
SELECT fastq_id, pair_name, seq1, qual1, seq2, qual2, (n1 = 0 OR n2 = 0) AS orphan FROM g WHERE n1 <= 1 AND n2 <= 1
