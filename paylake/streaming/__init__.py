"""Structured Streaming jobs: topic -> bronze -> silver -> database."""
