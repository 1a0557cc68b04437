"""Idempotent batch jobs that write tables. Each is safe to rerun, even after an interruption."""
