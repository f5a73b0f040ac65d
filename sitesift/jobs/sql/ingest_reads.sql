WITH r AS (SELECT DISTINCT fastq_id, read_name, mate, seq, qual FROM fastq_reads),
l AS (SELECT fastq_id, first(replace(sample_id, ' ', '_')) AS sample_id FROM sample_sheet GROUP BY fastq_id)
SELECT l.sample_id, r.fastq_id, r.read_name, regexp_replace(r.read_name, '/[12]$', '') AS pair_name, r.mate,
       upper(r.seq) AS seq, r.qual
FROM r JOIN l USING (fastq_id)
WHERE r.mate IN (1, 2) AND regexp_full_match(r.seq, '[ACGTNacgtn]+') AND length(r.qual) = length(r.seq)
  AND regexp_full_match(r.qual, '[!-~]*')
