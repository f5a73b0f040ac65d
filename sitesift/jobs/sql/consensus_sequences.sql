-- include: _control_depth
-- continue: _site_grid ratios=precise
-- include: _kept_sites
-- include: _target_positions
, ends AS (SELECT chrom, max(pos) AS last FROM positions GROUP BY chrom),
win AS (SELECT DISTINCT chrom, (pos - 1) // 1000 * 1000 + 1 AS w1 FROM positions),
-- Every position of each window, in or out of a region.
dots AS (SELECT w.chrom, w.w1, unnest(range(w.w1, least(w.w1 + 999, e.last) + 1)) AS pos FROM win w JOIN ends e USING (chrom)),
calls AS (
    SELECT s.chrom, s.pos, c.sample AS sample_id, string_split_regex(c.gt, '[/|]') AS gt, c.dp AS dp,
           list_concat([upper(s.ref)], string_split(upper(s.alt), ',')) AS alleles
    FROM (SELECT chrom, pos, ref, alt, unnest(calls) AS c FROM t_sites) s SEMI JOIN kept k ON k.chrom = s.chrom AND k.pos = s.pos),
pairs AS (
    SELECT chrom, pos, sample_id, least(alleles[TRY_CAST(gt[1] AS INT) + 1], alleles[TRY_CAST(gt[2] AS INT) + 1]) AS a,
           greatest(alleles[TRY_CAST(gt[1] AS INT) + 1], alleles[TRY_CAST(gt[2] AS INT) + 1]) AS b
    FROM calls WHERE len(gt) = 2 AND NOT list_contains(gt, '.') AND coalesce(dp <> 0, true)),
letters AS (
    SELECT chrom, pos, sample_id, CASE WHEN a = b THEN a ELSE
           map(['AG', 'CT', 'CG', 'AT', 'GT', 'AC'], ['R', 'Y', 'S', 'W', 'K', 'M'])[a || b] END AS letter
    FROM pairs WHERE a IN ('A', 'C', 'G', 'T') AND b IN ('A', 'C', 'G', 'T')),
own AS (SELECT DISTINCT sample_id FROM sheet WHERE targetlib)
SELECT o.sample_id, d.chrom, d.w1 AS window_pos_1, max(d.pos) AS window_pos_2,
       string_agg(coalesce(l.letter, 'N'), '' ORDER BY d.pos) AS seq, count(l.letter) AS n_called
FROM dots d CROSS JOIN own o LEFT JOIN letters l ON l.chrom = d.chrom AND l.pos = d.pos AND l.sample_id = o.sample_id
GROUP BY o.sample_id, d.chrom, d.w1
