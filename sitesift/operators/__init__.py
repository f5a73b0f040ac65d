"""DataFrame → DataFrame operators: samples, intervals, sites, mismapping, diversity,
alignments, reads and genome tables."""
