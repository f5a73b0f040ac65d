-- include: _site_grid
SELECT chrom, pos, ndp FROM ndp
