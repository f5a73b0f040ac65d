-- Every position of the target regions, once.
, positions AS (
    SELECT DISTINCT chrom, unnest(range(start + 1, "end" + 1)) AS pos FROM bed_regions
    WHERE kind = 'target' AND start >= 0 AND "end" > start)
