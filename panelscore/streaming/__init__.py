"""Structured Streaming jobs that process the logs incrementally.

Late rows are always accepted and duplicates are always dropped, however late they arrive. No
watermark could ever evict state, so these jobs keep their state in Parquet tables instead of Spark's
state store. Each job accepts a streaming DataFrame from any source, checkpoints its progress in its
output directory, and resumes from there without losing or duplicating rows.
"""
