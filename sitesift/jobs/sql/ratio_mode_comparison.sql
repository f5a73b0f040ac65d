-- include: _control_depth
, sheet AS (
    SELECT replace(individual_id, ' ', '_') AS individual_id, targetlib,
           CASE WHEN isnan(library_size) THEN NULL ELSE library_size END AS library_size FROM sample_sheet),
sizes AS (
    SELECT individual_id, max(library_size) FILTER (WHERE targetlib) AS ts,
           max(library_size) FILTER (WHERE NOT targetlib) AS cs FROM sheet GROUP BY individual_id),
approx AS (
    SELECT individual_id,
           CASE WHEN ts IS NULL OR cs IS NULL THEN NULL WHEN cs = 0 AND ts = 0 THEN 'NaN'::DOUBLE
                WHEN cs = 0 AND ts > 0 THEN 'Infinity'::DOUBLE WHEN cs = 0 THEN '-Infinity'::DOUBLE
                ELSE ts / cs END AS approx_ratio FROM sizes)
SELECT a.individual_id, a.approx_ratio, p.ratio AS precise_ratio,
       CASE WHEN isfinite(a.approx_ratio) AND isfinite(p.ratio) AND a.approx_ratio <> 0
            THEN (p.ratio - a.approx_ratio) / a.approx_ratio END AS rel_diff
FROM approx a FULL JOIN precise p USING (individual_id)
