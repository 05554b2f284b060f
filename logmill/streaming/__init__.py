"""Structured Streaming jobs: landing, stream de-duplication and rollups."""
