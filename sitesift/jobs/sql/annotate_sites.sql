-- include: _site_grid
, per_call AS (
    SELECT t.chrom, t.pos, x.i, m.mmct
    FROM t_sites t, range(1, len(t.calls) + 1) x(i)
    LEFT JOIN inds i ON i.t_sample = t.calls[x.i].sample
    LEFT JOIN mm m ON m.chrom = t.chrom AND m.pos = t.pos AND m.individual_id = i.individual_id),
arr AS (SELECT chrom, pos, list(mmct ORDER BY i) AS call_mmct FROM per_call GROUP BY chrom, pos)
SELECT a.chrom, a.pos, m.mmmct, n.ndp, a.call_mmct
FROM arr a JOIN mmmct m USING (chrom, pos) JOIN ndp n USING (chrom, pos)
