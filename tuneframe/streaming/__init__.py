"""Structured Streaming jobs that incrementally update outputs as records, requests and logs arrive."""
