-- include: _site_grid
-- include: _kept_sites
-- include: _window_diversity
SELECT * FROM report
