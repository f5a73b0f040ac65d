-- include: _site_grid
SELECT 'target' AS cohort, chrom, pos, sample_id, dp AS depth FROM t_dp
UNION ALL
SELECT 'control' AS cohort, chrom, pos, sample_id, dp AS depth FROM c_dp
