-- include: _site_grid
SELECT individual_id, n_sites, median_gdepth, max_gdepth FROM thr
