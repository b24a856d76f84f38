"""Structured Streaming jobs that keep prepared sets, counts and labels up to date."""
