WITH t AS (SELECT chrom, max("end") AS "end" FROM bed_regions
           WHERE kind = 'target' AND start >= 0 AND "end" > start GROUP BY chrom)
SELECT chrom, 0::BIGINT AS start, "end", (row_number() OVER (ORDER BY "end" DESC, chrom))::INTEGER AS rank FROM t
