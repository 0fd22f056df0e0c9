"""Table maintenance: compaction, repair, erasure and layout upgrades."""
