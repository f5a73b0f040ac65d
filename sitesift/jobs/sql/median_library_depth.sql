-- include: _control_depth
SELECT sample_id, n_sites, median_depth FROM medians
