"""Structured Streaming jobs: the continuous feed load and incrementally updated monthly means."""
