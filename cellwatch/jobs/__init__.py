"""Batch jobs that keep the lake's tables up to date. Each is safe to interrupt and rerun."""
