-- include: _control_depth
-- continue: _site_grid ratios=precise
-- include: _kept_sites
-- include: _window_diversity
SELECT * FROM report
