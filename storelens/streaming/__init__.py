"""Structured Streaming jobs that keep the snapshots and checks current as rows arrive."""
