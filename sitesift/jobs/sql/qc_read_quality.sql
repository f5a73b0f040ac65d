-- include: _reads
, m AS (SELECT fastq_id, mate, read_name, seq, qual,
               floor(list_sum(list_transform(range(1, length(qual) + 1), lambda i: ascii(substring(qual, i, 1)) - 33))
                     / length(qual))::INTEGER AS mean_q
        FROM r WHERE length(qual) > 0)
SELECT fastq_id, mate, mean_q, count(*) AS n_reads FROM m GROUP BY ALL
