"""Structured Streaming: ingestion of snapshots and log lines, and live views over them.

Every stream merges each micro-batch into stored tables with ``foreachBatch``.  A merge keeps the
row with the highest seq (or the latest line) per key and rewrites only the weeks the batch
touches, so a replayed batch leaves the tables unchanged and a restarted query resumes from its
checkpoint without loss or duplicates, whatever the batch boundaries.
"""
