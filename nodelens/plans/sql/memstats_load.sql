-- uses: memory_samples
SELECT node_id, "timestamp", alloc_bytes, sys_bytes, num_gc, source_file FROM memory_samples
