-- include: _site_grid
, calls AS (
    SELECT 'target' AS cohort, c.sample AS sample_id, c.gt AS gt, c.dp AS dp
    FROM (SELECT unnest(calls) AS c FROM t_sites)
    UNION ALL
    SELECT 'control', c.sample, c.gt, c.dp FROM (SELECT unnest(calls) AS c FROM c_sites)),
g AS (SELECT *, NOT list_contains(string_split_regex(gt, '[/|]'), '.') AS called,
             len(list_distinct(string_split_regex(gt, '[/|]'))) > 1 AS two FROM calls)
SELECT cohort, sample_id, count(*) AS n_sites, count(*) FILTER (WHERE coalesce(called, false)) AS n_called,
       (count(*) FILTER (WHERE coalesce(called, false)))::DOUBLE / count(*) AS call_rate,
       avg(dp) AS mean_dp,
       count(*) FILTER (WHERE coalesce(called, false) AND two) AS n_het,
       CASE WHEN count(*) FILTER (WHERE coalesce(called, false)) > 0
            THEN (count(*) FILTER (WHERE coalesce(called, false) AND two))::DOUBLE
                 / count(*) FILTER (WHERE coalesce(called, false)) END AS het_rate
FROM g GROUP BY cohort, sample_id
