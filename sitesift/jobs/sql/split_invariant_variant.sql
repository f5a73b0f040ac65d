-- include: _site_grid
SELECT chrom, pos, site_class FROM t_class WHERE site_class IS NOT NULL
