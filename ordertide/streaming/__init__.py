"""Structured Streaming jobs.

Each ``start_*`` function accepts any streaming DataFrame and updates a store with exactly-once
semantics. Each job taking ``(spark, data_dir)`` backfills that store by replaying a recorded table.
"""
