-- Diversity terms of the kept sites, the window grid, and the terms summed by population and window.
, present AS (SELECT DISTINCT c.sample AS sample_id FROM (SELECT unnest(calls) AS c FROM target_calls)),
pops AS (SELECT DISTINCT p.pop, p.sample_id FROM populations p JOIN present USING (sample_id)),
pop_n AS (SELECT pop, count(*) AS n_samples FROM pops GROUP BY pop),
div_sites AS (SELECT s.chrom, s.pos, s.calls FROM t_sites s SEMI JOIN kept k ON k.chrom = s.chrom AND k.pos = s.pos
              WHERE s.alt = '.' OR (length(s.alt) = 1 AND s.alt NOT LIKE '%,%')),
site_calls AS (SELECT chrom, pos, c.sample AS sample_id, c.gt AS gt, c.dp AS dp
               FROM (SELECT chrom, pos, unnest(calls) AS c FROM div_sites)),
called AS (SELECT s.chrom, s.pos, p.pop, unnest(string_split_regex(s.gt, '[/|]'))::INTEGER AS allele
           FROM site_calls s JOIN pops p USING (sample_id)
           WHERE NOT list_contains(string_split_regex(s.gt, '[/|]'), '.') AND coalesce(s.dp <> 0, true)),
allele_counts AS (SELECT chrom, pos, pop, allele, count(*) AS a FROM called GROUP BY ALL),
per AS (SELECT chrom, pos, pop, sum(a) AS n, sum(a * a) AS sq FROM allele_counts GROUP BY ALL),
terms AS (
    SELECT d.chrom, d.pos, pn.pop, coalesce(per.n, 0) AS n,
           (coalesce(per.n, 0) * coalesce(per.n, 0) - coalesce(per.sq, 0)) // 2 AS diffs,
           coalesce(per.n, 0) * (coalesce(per.n, 0) - 1) // 2 AS comps,
           pn.n_samples * (2 * pn.n_samples - 1) - coalesce(per.n, 0) * (coalesce(per.n, 0) - 1) // 2 AS missing
    FROM div_sites d CROSS JOIN pop_n pn
    LEFT JOIN per ON per.chrom = d.chrom AND per.pos = d.pos AND per.pop = pn.pop),
tgt AS (SELECT DISTINCT chrom, start, "end" FROM bed_regions WHERE kind = 'target' AND start >= 0 AND "end" > start),
ends AS (SELECT chrom, max("end") AS max_end FROM tgt GROUP BY chrom),
ks AS (SELECT DISTINCT chrom, unnest(range(start // 1000, ("end" - 1) // 1000 + 1)) AS k FROM tgt),
windows AS (SELECT ks.chrom, k * 1000 + 1 AS w1, least((k + 1) * 1000, max_end) AS w2 FROM ks JOIN ends USING (chrom)),
agg AS (
    SELECT w.chrom, w.w1, t.pop, count(*) FILTER (WHERE t.n > 0) AS no_sites, sum(t.diffs) AS d, sum(t.comps) AS c,
           sum(t.missing) AS m
    FROM terms t JOIN windows w ON w.chrom = t.chrom AND t.pos BETWEEN w.w1 AND w.w2
    GROUP BY ALL),
report AS (
SELECT pn.pop, w.chrom AS chromosome, w.w1 AS window_pos_1, w.w2 AS window_pos_2,
       CASE WHEN coalesce(a.c, 0) > 0 THEN a.d::DOUBLE / a.c END AS avg_pi,
       coalesce(a.no_sites, 0)::BIGINT AS no_sites, coalesce(a.d, 0)::BIGINT AS count_diffs,
       coalesce(a.c, 0)::BIGINT AS count_comparisons, coalesce(a.m, 0)::BIGINT AS count_missing
FROM windows w CROSS JOIN pop_n pn LEFT JOIN agg a ON a.chrom = w.chrom AND a.w1 = w.w1 AND a.pop = pn.pop)
