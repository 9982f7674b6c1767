"""Structured Streaming versions of the post and telemetry jobs."""
