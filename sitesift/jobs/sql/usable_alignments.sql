WITH a AS (SELECT DISTINCT * FROM alignments),
ops AS (SELECT *, regexp_extract_all(cigar, '(\d+)[MIDNSHP=X]', 1) AS lens,
               regexp_extract_all(cigar, '\d+([MIDNSHP=X])', 1) AS kinds FROM a
        WHERE (flag & 1796) = 0 AND chrom IS NOT NULL),
spans AS (SELECT *, list_sum(list_transform(range(1, len(lens) + 1),
              lambda i: CASE WHEN kinds[i] IN ('M', 'D', 'N', '=', 'X') THEN lens[i]::BIGINT ELSE 0 END)) AS rs FROM ops)
SELECT sample_id, read_id, flag, chrom, pos, mapq, cigar, coalesce(rs, 0)::BIGINT AS ref_span,
       pos + coalesce(rs, 0) - 1 AS end_pos
FROM spans
