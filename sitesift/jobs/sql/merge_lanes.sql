WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads),
l AS (SELECT fastq_id, first(replace(sample_id, ' ', '_')) AS sample_id, first(targetlib) AS targetlib
      FROM sample_sheet GROUP BY fastq_id)
SELECT sample_id, targetlib, fastq_id, read_name, mate, seq, qual FROM r JOIN l USING (fastq_id)
