-- include: _site_grid
SELECT chrom, pos, ac, an, n_samples, call_rate,
       CASE WHEN an > 0 THEN list_min(ac)::DOUBLE / an END AS maf
FROM t_class
