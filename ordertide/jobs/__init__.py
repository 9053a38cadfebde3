"""Batch jobs that persist their results. Each is safe to rerun, even after an interruption."""
