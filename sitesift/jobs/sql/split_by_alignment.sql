WITH a AS (SELECT DISTINCT * FROM alignments),
p AS (SELECT * FROM a WHERE (flag & 256) = 0 AND (flag & 2048) = 0)
SELECT sample_id, read_id,
       CASE WHEN count(*) FILTER (WHERE (flag & 1) <> 0) = 0 THEN 'unpaired'
            WHEN count(*) FILTER (WHERE (flag & 4) = 0) = 0 THEN 'unaligned'
            WHEN count(*) FILTER (WHERE (flag & 64) <> 0 AND (flag & 4) = 0 AND (flag & 2) <> 0) > 0
             AND count(*) FILTER (WHERE (flag & 128) <> 0 AND (flag & 4) = 0 AND (flag & 2) <> 0) > 0 THEN 'concordant'
            ELSE 'discordant' END AS status
FROM p GROUP BY sample_id, read_id
