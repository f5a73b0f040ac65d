-- include: _site_grid
, rows AS (SELECT * FROM sc WHERE depth IS NOT NULL),
g AS (
    SELECT 'individual' AS grouping, individual_id, NULL::VARCHAR AS region, depth, mmct FROM rows
    UNION ALL SELECT 'region', NULL, region, depth, mmct FROM rows
    UNION ALL SELECT 'individual_region', individual_id, region, depth, mmct FROM rows),
rng AS (SELECT min(depth)::DOUBLE AS lo, max(depth)::DOUBLE AS hi FROM rows),
b AS (SELECT g.*, rng.lo, rng.hi, (rng.hi - rng.lo) / 30 AS width,
             CASE WHEN rng.hi = rng.lo THEN 1
                  ELSE least(floor((g.depth - rng.lo) / ((rng.hi - rng.lo) / 30)) + 1, 30) END::INTEGER AS bin
      FROM g CROSS JOIN rng)
SELECT grouping, individual_id, region, mmct <> 0 AS mismapped, bin,
       lo + (bin - 1) * width AS bin_low, lo + (bin - 1) * width + width AS bin_high, count(*) AS n
FROM b GROUP BY grouping, individual_id, region, mmct <> 0, bin, lo, width
