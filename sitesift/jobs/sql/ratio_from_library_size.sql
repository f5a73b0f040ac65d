-- include: _site_grid
SELECT individual_id, target_size, control_size, ratio FROM ratios
