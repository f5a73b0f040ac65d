WITH t AS (SELECT DISTINCT chrom, start, "end" FROM bed_regions WHERE kind = 'target' AND start >= 0 AND "end" > start),
ends AS (SELECT chrom, max("end") AS max_end FROM t GROUP BY chrom),
ks AS (SELECT DISTINCT chrom, unnest(range(start // 1000, ("end" - 1) // 1000 + 1)) AS k FROM t)
SELECT ks.chrom, k * 1000 + 1 AS window_pos_1, least((k + 1) * 1000, max_end) AS window_pos_2
FROM ks JOIN ends USING (chrom)
