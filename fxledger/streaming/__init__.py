"""Structured Streaming jobs built from the same DataFrame operators as the batch jobs."""
