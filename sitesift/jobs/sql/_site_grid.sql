-- Shared common table expressions: single non-indel records per site of both
-- cohorts, the sheet's individuals with their libraries and library-size
-- ratio, and the grid of sites x individuals with depths and MMCT.
WITH
t_recs AS (
    SELECT DISTINCT chrom, pos, ref, alt, qual, info, calls FROM target_calls
    WHERE NOT list_contains(string_split(info, ';'), 'INDEL')),
t_sites AS (SELECT * FROM t_recs QUALIFY count(*) OVER (PARTITION BY chrom, pos) = 1),
c_recs AS (
    SELECT DISTINCT chrom, pos, ref, alt, qual, info, calls FROM control_calls
    WHERE NOT list_contains(string_split(info, ';'), 'INDEL')),
c_sites AS (SELECT * FROM c_recs QUALIFY count(*) OVER (PARTITION BY chrom, pos) = 1),
sheet AS (
    SELECT replace(individual_id, ' ', '_') AS individual_id, replace(sample_id, ' ', '_') AS sample_id,
           targetlib, CASE WHEN isnan(library_size) THEN NULL ELSE library_size END AS library_size
    FROM sample_sheet),
sizes AS (
    SELECT individual_id,
           max(library_size) FILTER (WHERE targetlib) AS target_size,
           max(library_size) FILTER (WHERE NOT targetlib) AS control_size
    FROM sheet GROUP BY individual_id),
ratios AS (
    SELECT individual_id, target_size, control_size,
           CASE WHEN target_size IS NULL OR control_size IS NULL THEN NULL
                WHEN control_size = 0 AND target_size = 0 THEN 'NaN'::DOUBLE
                WHEN control_size = 0 AND target_size > 0 THEN 'Infinity'::DOUBLE
                WHEN control_size = 0 THEN '-Infinity'::DOUBLE
                ELSE target_size / control_size END AS ratio
    FROM sizes),
inds AS (
    SELECT individual_id,
           min(sample_id) FILTER (WHERE targetlib) AS t_sample,
           min(sample_id) FILTER (WHERE NOT targetlib) AS c_sample
    FROM sheet GROUP BY individual_id HAVING bool_or(targetlib)),
grid_sites AS (SELECT chrom, pos FROM t_sites UNION SELECT chrom, pos FROM c_sites),
t_dp AS (SELECT chrom, pos, c.sample AS sample_id, c.dp AS dp FROM (SELECT chrom, pos, unnest(calls) AS c FROM t_sites)),
c_dp AS (SELECT chrom, pos, c.sample AS sample_id, c.dp AS dp FROM (SELECT chrom, pos, unnest(calls) AS c FROM c_sites)),
grid AS (
    SELECT s.chrom, s.pos, i.individual_id, r.ratio, td.dp AS t_raw,
           coalesce(td.dp, 0) AS t, coalesce(cd.dp, 0) AS c
    FROM grid_sites s CROSS JOIN inds i
    LEFT JOIN ratios r ON r.individual_id = i.individual_id
    LEFT JOIN t_dp td ON td.chrom = s.chrom AND td.pos = s.pos AND td.sample_id = i.t_sample
    LEFT JOIN c_dp cd ON cd.chrom = s.chrom AND cd.pos = s.pos AND cd.sample_id = i.c_sample),
mm AS (
    SELECT *, CASE WHEN c = 0 OR ratio IS NULL OR isnan(ratio) OR ratio = 0 THEN 0.0
                   WHEN t = 0 OR isinf(ratio) THEN 1.0
                   ELSE (c::DOUBLE / t) * ratio END AS mmct
    FROM grid),
sc_regions AS (
    SELECT DISTINCT chrom, start, "end", region FROM bed_regions
    WHERE kind = 'singlecopy' AND start >= 0 AND "end" > start),
sc AS (
    SELECT m.chrom, m.pos, r.region, r.start AS region_start, r."end" AS region_end, m.individual_id,
           m.t_raw AS depth, m.mmct
    FROM mm m JOIN sc_regions r ON m.chrom = r.chrom AND r.start < m.pos AND m.pos <= r."end"),
thr AS (
    SELECT individual_id, count(*) AS n_sites, quantile_cont(depth, 0.5)::DOUBLE AS median_gdepth,
           2 * quantile_cont(depth, 0.5)::DOUBLE AS max_gdepth
    FROM sc WHERE mmct = 0 AND depth IS NOT NULL GROUP BY individual_id),
ndp AS (
    SELECT m.chrom, m.pos,
           (count(*) FILTER (WHERE m.t_raw IS NOT NULL AND m.t_raw >= 1 AND m.t_raw <= thr.max_gdepth))::INTEGER AS ndp
    FROM mm m SEMI JOIN t_sites ts ON ts.chrom = m.chrom AND ts.pos = m.pos
    LEFT JOIN thr ON thr.individual_id = m.individual_id
    GROUP BY m.chrom, m.pos),
mmmct AS (SELECT chrom, pos, avg(mmct) AS mmmct FROM mm GROUP BY chrom, pos),
t_alleles AS (
    SELECT chrom, pos, ref, alt, qual, info,
           len(calls) AS n_samples,
           CASE WHEN alt = '.' THEN 0 ELSE len(string_split(alt, ',')) END AS n_alts,
           list_filter(flatten(list_transform(calls, lambda c: list_transform(string_split_regex(c.gt, '[/|]'),
               lambda a: CASE WHEN a = '.' THEN NULL ELSE TRY_CAST(a AS INTEGER) END))), lambda a: a IS NOT NULL) AS called
    FROM t_sites),
t_stats AS (
    SELECT chrom, pos, ref, alt, qual, info, n_samples, n_alts,
           list_transform(range(0, n_alts + 1), lambda i: len(list_filter(called, lambda a: a = i))) AS ac,
           len(called) AS an
    FROM t_alleles),
t_class AS (
    SELECT *, an::DOUBLE / (2 * n_samples) AS call_rate,
           CASE WHEN an > 0 AND (n_alts = 0 OR list_min(ac) = 0) THEN 'invariant'
                WHEN n_alts > 0 AND list_min(ac) >= 1 THEN 'variant' END AS site_class,
           TRY_CAST(regexp_extract(';' || info, ';MQ=([^;]*)', 1) AS INTEGER) AS mq,
           TRY_CAST(regexp_extract(';' || info, ';MQ0F=([^;]*)', 1) AS DOUBLE) AS mq0f
    FROM t_stats)
