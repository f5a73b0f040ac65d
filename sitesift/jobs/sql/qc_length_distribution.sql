WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads)
SELECT fastq_id, mate, length(seq)::INTEGER AS length, count(*) AS n_reads FROM r GROUP BY ALL
