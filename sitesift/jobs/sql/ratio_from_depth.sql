-- include: _control_depth
SELECT individual_id, target_median, control_median, ratio FROM precise
