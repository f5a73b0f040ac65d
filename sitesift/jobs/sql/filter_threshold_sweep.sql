-- include: _control_depth
-- continue: _site_grid ratios=precise
, passed AS (
    SELECT m.mmmct, n.ndp FROM t_class t JOIN mmmct m USING (chrom, pos) JOIN ndp n USING (chrom, pos)
    WHERE t.site_class IS NOT NULL AND t.call_rate >= 0.8
      AND (t.site_class = 'invariant' OR coalesce(t.qual >= 30, false))
      AND NOT coalesce(t.mq < 30, false) AND NOT coalesce(t.mq0f > 0.25, false)),
settings AS (
    SELECT max_mmmct::DOUBLE AS max_mmmct, min_ndp::INTEGER AS min_ndp
    FROM (SELECT unnest([0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1]) AS max_mmmct)
    CROSS JOIN (SELECT unnest(range(1, count(*) + 1)) AS min_ndp FROM inds))
SELECT s.max_mmmct, s.min_ndp, count(p.ndp) AS n_kept,
       CASE WHEN (SELECT count(*) FROM t_sites) > 0 THEN count(p.ndp)::DOUBLE / (SELECT count(*) FROM t_sites) END AS kept_share
FROM settings s LEFT JOIN passed p ON NOT coalesce(p.mmmct > s.max_mmmct, false) AND NOT coalesce(p.ndp < s.min_ndp, false)
GROUP BY ALL
