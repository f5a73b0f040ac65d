WITH tiles AS (SELECT DISTINCT chrom, start, upper(seq) AS seq FROM genome_tiles),
contigs AS (SELECT chrom, min(start) AS first, string_agg(seq, '' ORDER BY start) AS seq FROM tiles GROUP BY chrom),
places AS (SELECT chrom, first + i AS pos, substring(seq, i, 100) AS word FROM contigs, range(1, length(seq) - 98) t(i)),
words AS (
    SELECT p.chrom, p.pos, word, reverse(translate(word, 'ACGT', 'TGCA')) AS backwards,
           EXISTS (SELECT 1 FROM bed_regions b WHERE b.kind = 'target' AND b.start >= 0 AND b."end" > b.start
                   AND b.chrom = p.chrom AND b.start < p.pos AND p.pos <= b."end") AS target
    FROM places p WHERE word NOT LIKE '%N%')
SELECT a.chrom, a.pos, count(*) FILTER (WHERE b.target) AS target_copies, count(*) FILTER (WHERE NOT b.target) AS other_copies
FROM words a JOIN words b ON least(a.word, a.backwards) = least(b.word, b.backwards) AND (a.chrom <> b.chrom OR a.pos <> b.pos)
WHERE a.target GROUP BY ALL
