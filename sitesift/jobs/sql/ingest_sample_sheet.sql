WITH s AS (SELECT replace(individual_id, ' ', '_') AS individual_id, replace(sample_id, ' ', '_') AS sample_id,
                  targetlib, fastq_id, fq1, fq2, bam,
                  CASE WHEN isnan(library_size) THEN NULL ELSE library_size END AS library_size FROM sample_sheet),
g AS (SELECT sample_id, count(DISTINCT individual_id) AS n_ind, count(DISTINCT targetlib) AS n_role,
             count(*) FILTER (WHERE fastq_id IS NULL OR fq1 IS NULL OR fq2 IS NULL) AS n_missing,
             count(*) FILTER (WHERE individual_id IS NULL OR targetlib IS NULL) AS n_null,
             max(individual_id) AS individual_id, bool_or(targetlib) AS targetlib, count(*)::INTEGER AS n_lanes,
             list_sort(list(fastq_id) FILTER (WHERE fastq_id IS NOT NULL)) AS fastq_ids, max(bam) AS bam,
             max(library_size) AS library_size
      FROM s GROUP BY sample_id),
ok AS (SELECT * FROM g WHERE n_ind <= 1 AND n_role <= 1 AND n_missing = 0 AND n_null = 0),
roles AS (SELECT individual_id, count(DISTINCT targetlib) AS n_roles FROM ok GROUP BY individual_id)
SELECT sample_id, individual_id, targetlib, n_lanes, fastq_ids, bam, library_size, n_roles = 2 AS paired
FROM ok JOIN roles USING (individual_id)
