"""Table maintenance jobs: retention, compaction, merging and rollup repair."""
