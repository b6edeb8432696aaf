"""Structured Streaming jobs.  Every stream writes through ``foreachBatch``
under its micro-batch id, so a replayed batch rewrites exactly its own
partitions, and no state depends on a watermark: late events add to their own
day whenever they arrive."""
