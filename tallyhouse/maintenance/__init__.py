"""Incremental maintenance of stored tables. All jobs are idempotent."""
