"""Models that produce estimates for manual review. They never affect calculated tax amounts."""
