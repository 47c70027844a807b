"""Structured Streaming versions of the jobs and the one-minute refresh."""
