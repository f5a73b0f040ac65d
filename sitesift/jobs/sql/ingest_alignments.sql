WITH a AS (SELECT DISTINCT * FROM alignments),
ops AS (SELECT *, regexp_extract_all(cigar, '(\d+)[MIDNSHP=X]', 1) AS lens,
               regexp_extract_all(cigar, '\d+([MIDNSHP=X])', 1) AS kinds FROM a),
sums AS (SELECT *,
         coalesce(list_sum(list_transform(range(1, len(lens) + 1), lambda i: CASE WHEN kinds[i] IN ('M', 'I', 'S', '=', 'X')
                  THEN lens[i]::BIGINT ELSE 0 END)), 0) AS qlen,
         coalesce(list_sum(list_transform(range(1, len(lens) + 1), lambda i: CASE WHEN kinds[i] IN ('M', 'D', 'N', '=', 'X')
                  THEN lens[i]::BIGINT ELSE 0 END)), 0) AS rspan
         FROM ops)
SELECT sample_id, read_id, flag, chrom, pos, CASE WHEN (flag & 4) = 0 THEN pos + rspan - 1 END AS end_pos, mapq, cigar
FROM sums
WHERE NOT (seq <> '*' AND cigar <> '*' AND length(seq) <> qlen)
  AND NOT (qual <> '*' AND length(qual) <> length(seq))
  AND mapq BETWEEN 0 AND 255
  AND NOT ((flag & 4) = 0 AND (chrom IS NULL OR pos < 1 OR cigar = '*' OR cigar IS NULL))
