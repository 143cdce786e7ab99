"""Table maintenance: compaction, purging, incremental updates and audits."""
