"""Structured Streaming jobs that process new files in the input tables.

Each job checkpoints under ``out_dir`` and commits its output by micro-batch ID, so restarts lose
no data and replayed batches are idempotent. By default a job processes the available data and
returns its output table; with ``every_seconds`` it keeps running on a processing-time trigger.
"""
