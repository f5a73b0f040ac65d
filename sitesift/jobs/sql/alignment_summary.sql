WITH a AS (SELECT DISTINCT * FROM alignments),
g AS (
    SELECT sample_id, read_id,
           count(*) FILTER (WHERE (flag & 2304) = 0) AS n_primary,
           count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 1) <> 0) AS n_paired,
           count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 4) = 0) AS n_mapped,
           count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 64) <> 0 AND (flag & 4) = 0 AND (flag & 2) <> 0) AS r1p,
           count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 128) <> 0 AND (flag & 4) = 0 AND (flag & 2) <> 0) AS r2p,
           count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 64) <> 0 AND (flag & 4) = 0) AS r1m,
           count(*) FILTER (WHERE (flag & 2304) = 0 AND (flag & 128) <> 0 AND (flag & 4) = 0) AS r2m,
           count(*) FILTER (WHERE (flag & 256) <> 0) AS n_sec
    FROM a GROUP BY sample_id, read_id),
s AS (SELECT *, CASE WHEN n_paired = 0 THEN 'unpaired' WHEN n_mapped = 0 THEN 'unaligned'
                     WHEN r1p > 0 AND r2p > 0 THEN 'concordant' ELSE 'discordant' END AS status
      FROM g WHERE n_primary > 0)
SELECT sample_id, count(*) AS pairs,
       count(*) FILTER (WHERE status = 'concordant' AND n_sec = 0) AS concordant_once,
       count(*) FILTER (WHERE status = 'concordant' AND n_sec > 0) AS concordant_multi,
       count(*) FILTER (WHERE status = 'discordant' AND r1m > 0 AND r2m > 0 AND n_sec = 0) AS discordant_once,
       count(*) - count(*) FILTER (WHERE status = 'concordant')
                - count(*) FILTER (WHERE status = 'discordant' AND r1m > 0 AND r2m > 0 AND n_sec = 0) AS not_aligned,
       sum(n_mapped)::DOUBLE / (2 * count(*)) AS overall_rate
FROM s WHERE status <> 'unpaired' GROUP BY sample_id
