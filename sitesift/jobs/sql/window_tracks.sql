-- include: _control_depth
-- continue: _site_grid ratios=precise
-- include: _kept_sites
-- include: _window_diversity
SELECT pop, 'pi' AS track, chromosome, window_pos_1, window_pos_2, avg_pi AS value FROM report
UNION ALL
SELECT pop, 'scorability' AS track, chromosome, window_pos_1, window_pos_2, no_sites::DOUBLE AS value FROM report
