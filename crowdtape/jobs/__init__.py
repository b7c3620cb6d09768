"""Batch jobs that write to a warehouse. Each job commits atomically and is safe to rerun."""
