"""Structured Streaming jobs that incrementally update saved tables as new deliveries arrive."""
