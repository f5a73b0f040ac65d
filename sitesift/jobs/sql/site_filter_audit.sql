-- include: _site_grid
, f AS (
    SELECT t.*, m.mmmct, n.ndp FROM t_class t JOIN mmmct m USING (chrom, pos) JOIN ndp n USING (chrom, pos)),
c AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE site_class IS NULL) AS unclassified,
           count(*) FILTER (WHERE call_rate < 0.8) AS call_rate,
           count(*) FILTER (WHERE site_class = 'variant' AND coalesce(qual < 30, true)) AS qual,
           count(*) FILTER (WHERE mq < 30) AS mq,
           count(*) FILTER (WHERE mq0f > 0.25) AS mq0f,
           count(*) FILTER (WHERE mmmct > 0) AS mmmct,
           count(*) FILTER (WHERE ndp < 1) AS ndp,
           count(*) FILTER (WHERE site_class IS NOT NULL AND call_rate >= 0.8
                            AND (site_class = 'invariant' OR coalesce(qual >= 30, false))
                            AND NOT coalesce(mq < 30, false) AND NOT coalesce(mq0f > 0.25, false)
                            AND NOT coalesce(mmmct > 0, false) AND NOT coalesce(ndp < 1, false)) AS kept
    FROM f)
SELECT reason, n_sites FROM c UNPIVOT (n_sites FOR reason IN (total, unclassified, call_rate, qual, mq, mq0f, mmmct, ndp, kept))
