-- Shared common table expressions: distinct reads and their per-base rows.
WITH
r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads),
b AS (SELECT fastq_id, mate, i AS cycle, upper(substring(seq, i, 1)) AS base, ascii(substring(qual, i, 1)) - 33 AS q
      FROM r, range(1, length(seq) + 1) t(i))
