-- include: _reads
, ad AS (SELECT DISTINCT name, upper(substring(seq, 1, 12)) AS probe FROM adapters WHERE name IS NOT NULL AND seq IS NOT NULL),
st AS (SELECT r.fastq_id, r.mate, r.read_name, r.seq, r.qual, ad.name AS adapter,
              min(CASE WHEN instr(upper(r.seq), ad.probe) > 0 THEN instr(upper(r.seq), ad.probe) END) AS start
       FROM r CROSS JOIN ad GROUP BY ALL),
files AS (SELECT fastq_id, mate, count(*) AS total, max(length(seq)) AS maxlen FROM r GROUP BY ALL),
names AS (SELECT DISTINCT name AS adapter FROM ad),
grid AS (SELECT f.fastq_id, f.mate, n.adapter, c AS cycle, f.total
         FROM files f CROSS JOIN names n, range(1, f.maxlen + 1) t(c))
SELECT g.fastq_id, g.mate, g.adapter, g.cycle::INTEGER AS cycle,
       (SELECT count(*) FROM st WHERE st.fastq_id = g.fastq_id AND st.mate = g.mate AND st.adapter = g.adapter
                                  AND st.start <= g.cycle) * 100.0 / g.total AS pct
FROM grid g
