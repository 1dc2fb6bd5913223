"""Structured Streaming: completion markers, a continuous sync, streaming upserts and hourly volume."""
