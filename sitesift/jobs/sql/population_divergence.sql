-- include: _control_depth
-- continue: _site_grid ratios=precise
-- include: _kept_sites
-- include: _window_diversity
, pairs AS (SELECT a.pop AS pop1, b.pop AS pop2 FROM pop_n a JOIN pop_n b ON a.pop < b.pop),
ns AS (SELECT chrom, pos, pop, sum(a) AS n FROM allele_counts GROUP BY ALL),
-- Pairs of called alleles, one from each population, that are equal.
same AS (SELECT x.chrom, x.pos, x.pop AS pop1, y.pop AS pop2, sum(x.a * y.a) AS same
         FROM allele_counts x JOIN allele_counts y ON x.chrom = y.chrom AND x.pos = y.pos AND x.allele = y.allele AND x.pop < y.pop GROUP BY ALL),
between_pops AS (
    SELECT p.pop1, p.pop2, x.chrom, x.pos, x.n * y.n AS comps, x.n * y.n - coalesce(s.same, 0) AS diffs
    FROM pairs p JOIN ns x ON x.pop = p.pop1 JOIN ns y ON y.pop = p.pop2 AND y.chrom = x.chrom AND y.pos = x.pos
    LEFT JOIN same s ON s.pop1 = p.pop1 AND s.pop2 = p.pop2 AND s.chrom = x.chrom AND s.pos = x.pos),
summed AS (
    SELECT p.pop1, p.pop2, w.chrom, w.w1, w.w2, count(b.pos) AS no_sites, coalesce(sum(b.diffs), 0) AS d, coalesce(sum(b.comps), 0) AS c
    FROM pairs p CROSS JOIN windows w
    LEFT JOIN between_pops b ON b.pop1 = p.pop1 AND b.pop2 = p.pop2 AND b.chrom = w.chrom AND b.pos BETWEEN w.w1 AND w.w2
    GROUP BY ALL)
SELECT s.pop1, s.pop2, s.chrom AS chromosome, s.w1 AS window_pos_1, s.w2 AS window_pos_2,
       CASE WHEN s.c > 0 THEN s.d::DOUBLE / s.c END AS dxy,
       CASE WHEN s.d > 0 THEN 1 - (x.avg_pi + y.avg_pi) / (2 * s.d::DOUBLE / s.c) END AS fst,
       s.no_sites, s.d::BIGINT AS count_diffs, s.c::BIGINT AS count_comparisons
FROM summed s
JOIN report x ON x.pop = s.pop1 AND x.chromosome = s.chrom AND x.window_pos_1 = s.w1
JOIN report y ON y.pop = s.pop2 AND y.chromosome = s.chrom AND y.window_pos_1 = s.w1
