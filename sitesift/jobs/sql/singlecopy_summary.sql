-- include: _site_grid
, rows AS (SELECT * FROM sc WHERE depth IS NOT NULL),
g AS (
    SELECT 'individual' AS grouping, individual_id, NULL::VARCHAR AS region, depth, mmct FROM rows
    UNION ALL SELECT 'region', NULL, region, depth, mmct FROM rows
    UNION ALL SELECT 'individual_region', individual_id, region, depth, mmct FROM rows)
SELECT grouping, individual_id, region, count(*) AS n_all, quantile_cont(depth, 0.5)::DOUBLE AS median_all,
       2 * quantile_cont(depth, 0.5)::DOUBLE AS max_all,
       count(*) FILTER (WHERE mmct = 0) AS n_clean,
       (quantile_cont(depth, 0.5) FILTER (WHERE mmct = 0))::DOUBLE AS median_clean,
       2 * (quantile_cont(depth, 0.5) FILTER (WHERE mmct = 0))::DOUBLE AS max_clean
FROM g GROUP BY grouping, individual_id, region
