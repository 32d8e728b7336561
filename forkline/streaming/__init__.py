"""Structured Streaming jobs and the restart-safe table sink they write to."""
