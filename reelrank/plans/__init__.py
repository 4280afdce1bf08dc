"""Batch jobs that read from a store and commit their writes to it atomically."""
