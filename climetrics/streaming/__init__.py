"""Structured Streaming jobs: continuous load of station rows and live daily aggregates."""
