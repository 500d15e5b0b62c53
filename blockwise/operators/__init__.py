"""DataFrame-to-DataFrame operators: records, statistics, merges, ranges, quality checks."""
