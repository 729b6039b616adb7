"""Batch jobs that write to a warehouse. Each job commits its tables atomically."""
