"""Batch jobs that write to the warehouse: staging, dimension and fact loads, and maintenance."""
