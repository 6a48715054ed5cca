"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and an output directory and returns a running job. When restarted
with the same directory, the job resumes from its checkpoint without data loss or duplicates. The `(spark, data_dir)`
entry points process all available data and return the result.

Shards can arrive days late and must still be processed, so no job sets a watermark and state is never evicted.
Instead, state is kept small: one row per entry, version, hour or shard, never one per line.
"""
