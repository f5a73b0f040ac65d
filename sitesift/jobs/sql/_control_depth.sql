-- Shared common table expressions: per-base depth of every sheet library over
-- the control regions, walked from each usable record's CIGAR.
WITH
a AS (SELECT DISTINCT * FROM alignments),
u AS (SELECT sample_id, chrom, pos, regexp_extract_all(cigar, '(\d+)[MIDNSHP=X]', 1) AS lens,
             regexp_extract_all(cigar, '\d+([MIDNSHP=X])', 1) AS kinds
      FROM a WHERE (flag & 1796) = 0 AND chrom IS NOT NULL),
ops AS (SELECT sample_id, chrom, pos, i, lens[i]::BIGINT AS n, kinds[i] AS op,
               list_sum(list_transform(range(1, i), lambda j: CASE WHEN kinds[j] IN ('M', 'D', 'N', '=', 'X')
                                                             THEN lens[j]::BIGINT ELSE 0 END)) AS ref_off
        FROM u, range(1, len(lens) + 1) t(i)),
placed AS (SELECT sample_id, chrom, pos + coalesce(ref_off, 0) + k AS p
           FROM ops, range(0, n) t(k) WHERE op IN ('M', '=', 'X')),
ctl AS (SELECT DISTINCT chrom, start, "end" FROM bed_regions WHERE kind = 'control' AND start >= 0 AND "end" > start),
inside AS (SELECT sample_id, chrom, p FROM placed x
           WHERE EXISTS (SELECT 1 FROM ctl c WHERE c.chrom = x.chrom AND c.start < x.p AND x.p <= c."end")),
libs AS (SELECT DISTINCT replace(sample_id, ' ', '_') AS sample_id FROM sample_sheet),
counts AS (SELECT chrom, p AS pos, sample_id, count(*) AS depth FROM inside GROUP BY ALL),
covered AS (SELECT DISTINCT c.chrom, c.pos FROM counts c JOIN libs USING (sample_id)),
dense AS (SELECT v.chrom, v.pos, l.sample_id, coalesce(c.depth, 0)::INTEGER AS depth
          FROM covered v CROSS JOIN libs l
          LEFT JOIN counts c ON c.chrom = v.chrom AND c.pos = v.pos AND c.sample_id = l.sample_id),
medians AS (SELECT l.sample_id, count(d.depth) AS n_sites, quantile_cont(d.depth, 0.5)::DOUBLE AS median_depth
            FROM libs l LEFT JOIN dense d USING (sample_id) GROUP BY l.sample_id),
roles AS (SELECT DISTINCT replace(individual_id, ' ', '_') AS individual_id, replace(sample_id, ' ', '_') AS sample_id,
                 targetlib FROM sample_sheet),
depth_ratios AS (
    SELECT r.individual_id, max(m.median_depth) FILTER (WHERE r.targetlib) AS target_median,
           max(m.median_depth) FILTER (WHERE NOT r.targetlib) AS control_median
    FROM roles r LEFT JOIN medians m USING (sample_id) GROUP BY r.individual_id),
precise AS (
    SELECT individual_id, target_median, control_median,
           CASE WHEN target_median IS NULL OR control_median IS NULL THEN NULL
                WHEN control_median = 0 AND target_median = 0 THEN 'NaN'::DOUBLE
                WHEN control_median = 0 AND target_median > 0 THEN 'Infinity'::DOUBLE
                WHEN control_median = 0 THEN '-Infinity'::DOUBLE
                ELSE target_median / control_median END AS ratio
    FROM depth_ratios)
