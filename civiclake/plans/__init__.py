"""Batch jobs that move requests through bronze, silver, the serving table and gold."""
