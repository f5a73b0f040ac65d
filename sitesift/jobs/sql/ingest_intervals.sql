SELECT DISTINCT kind, chrom, start, "end", region, "end" - start AS length FROM bed_regions
WHERE chrom IS NOT NULL AND start IS NOT NULL AND "end" IS NOT NULL AND start >= 0 AND "end" > start
  AND kind IN ('target', 'control', 'singlecopy')
