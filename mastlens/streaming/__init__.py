"""Streaming jobs that incrementally update a table from Parquet files arriving in ``<inbox_dir>/<table>``.

Each run processes all new files in micro-batches and returns the stored result. Its checkpoint is saved
alongside the result, so a job can safely be rerun after being stopped or failing at any point.
No watermark is set: rows can arrive more than a month late, and none may be dropped.
"""
