-- include: _site_grid
, present AS (SELECT DISTINCT c.sample AS sample_id FROM (SELECT unnest(calls) AS c FROM target_calls)),
pops AS (SELECT DISTINCT p.pop, p.sample_id FROM populations p JOIN present USING (sample_id)),
pop_n AS (SELECT pop, count(*) AS n_samples FROM pops GROUP BY pop),
div_sites AS (SELECT chrom, pos, calls FROM t_sites WHERE alt = '.' OR (length(alt) = 1 AND alt NOT LIKE '%,%')),
site_calls AS (SELECT chrom, pos, c.sample AS sample_id, c.gt AS gt, c.dp AS dp
               FROM (SELECT chrom, pos, unnest(calls) AS c FROM div_sites)),
called AS (SELECT s.chrom, s.pos, p.pop, unnest(string_split_regex(s.gt, '[/|]'))::INTEGER AS allele
           FROM site_calls s JOIN pops p USING (sample_id)
           WHERE NOT list_contains(string_split_regex(s.gt, '[/|]'), '.') AND coalesce(s.dp <> 0, true)),
counts AS (SELECT chrom, pos, pop, allele, count(*) AS a FROM called GROUP BY ALL),
per AS (SELECT chrom, pos, pop, sum(a) AS n, sum(a * a) AS sq FROM counts GROUP BY ALL),
pop_sites AS (SELECT d.chrom, d.pos, n.pop, n.n_samples FROM div_sites d CROSS JOIN pop_n n)
SELECT g.pop, g.chrom, g.pos, coalesce(per.n, 0)::INTEGER AS n_alleles,
       ((coalesce(per.n, 0) * coalesce(per.n, 0) - coalesce(per.sq, 0)) // 2)::BIGINT AS count_diffs,
       (coalesce(per.n, 0) * (coalesce(per.n, 0) - 1) // 2)::BIGINT AS count_comparisons,
       (g.n_samples * (2 * g.n_samples - 1) - coalesce(per.n, 0) * (coalesce(per.n, 0) - 1) // 2)::BIGINT AS count_missing
FROM pop_sites g LEFT JOIN per ON per.chrom = g.chrom AND per.pos = g.pos AND per.pop = g.pop
