-- include: _site_grid
, tiles AS (SELECT DISTINCT ON (chrom, start) chrom, start, seq FROM genome_tiles)
SELECT s.chrom, s.pos, s.ref, upper(substring(t.seq, (s.pos - t.start)::INTEGER, 1)) AS genome_base,
       CASE WHEN t.seq IS NULL THEN NULL ELSE upper(substring(t.seq, (s.pos - t.start)::INTEGER, 1)) = upper(s.ref) END AS matches
FROM t_sites s LEFT JOIN tiles t ON t.chrom = s.chrom AND t.start < s.pos AND s.pos <= t.start + length(t.seq)
