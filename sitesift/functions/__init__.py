"""Column expressions: identifiers, IEEE division, VCF fields, CIGAR strings, flags."""
