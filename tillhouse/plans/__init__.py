"""Batch jobs that read, transform, write and verify data. Each is safe to rerun if interrupted."""
