"""Batch jobs that write and maintain tables. Each is safe to rerun after an interruption."""
