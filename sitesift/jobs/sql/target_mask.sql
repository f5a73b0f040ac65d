-- include: _control_depth
-- continue: _site_grid ratios=precise
-- include: _kept_sites
-- include: _target_positions
, marked AS (
    SELECT p.chrom, p.pos, CASE WHEN k.pos IS NOT NULL THEN 'kept' WHEN t.pos IS NULL THEN 'no_data' WHEN m.mmmct > 0 THEN 'mismapped'
                                WHEN n.ndp < 1 THEN 'copy_number' ELSE 'quality' END AS status
    FROM positions p LEFT JOIN kept k USING (chrom, pos) LEFT JOIN t_sites t USING (chrom, pos)
    LEFT JOIN mmmct m USING (chrom, pos) LEFT JOIN ndp n USING (chrom, pos)),
-- Neighbouring positions of one status have the same difference from their rank.
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY chrom, status ORDER BY pos) AS run FROM marked)
SELECT chrom, min(pos) - 1 AS start, max(pos) AS "end", status FROM runs GROUP BY chrom, status, run
