-- include: _control_depth
SELECT chrom, pos, sample_id, depth FROM dense
