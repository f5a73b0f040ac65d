-- Sites that the paralog filter keeps, after the common table expressions of _site_grid.
, kept AS (
    SELECT t.chrom, t.pos FROM t_class t JOIN mmmct m USING (chrom, pos) JOIN ndp n USING (chrom, pos)
    WHERE t.site_class IS NOT NULL AND t.call_rate >= 0.8
      AND (t.site_class = 'invariant' OR coalesce(t.qual >= 30, false))
      AND NOT coalesce(t.mq < 30, false) AND NOT coalesce(t.mq0f > 0.25, false)
      AND NOT coalesce(m.mmmct > 0, false) AND NOT coalesce(n.ndp < 1, false))
