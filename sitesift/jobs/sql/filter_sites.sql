-- include: _site_grid
SELECT t.chrom, t.pos,
       coalesce(t.mq < 30, false) AS fail_mq, coalesce(t.mq0f > 0.25, false) AS fail_mq0f,
       coalesce(m.mmmct > 0, false) AS fail_mmmct, coalesce(n.ndp < 1, false) AS fail_ndp,
       NOT (coalesce(t.mq < 30, false) OR coalesce(t.mq0f > 0.25, false)
            OR coalesce(m.mmmct > 0, false) OR coalesce(n.ndp < 1, false)) AS kept
FROM t_class t JOIN mmmct m USING (chrom, pos) JOIN ndp n USING (chrom, pos)
