-- include: _site_grid
SELECT chrom, pos, site_class, call_rate, qual FROM t_class
WHERE site_class IS NOT NULL AND call_rate >= 0.8 AND (site_class = 'invariant' OR coalesce(qual >= 30, false))
