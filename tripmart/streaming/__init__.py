"""Structured Streaming jobs: trip messages and newly arriving monthly files."""
