"""Continuous twins of the ingest chain (Structured Streaming).

Each stage reads a stream, applies the same decoder or join as its batch
twin and writes to an exactly-once sink with its own checkpoint, so a stage
can be stopped and restarted at any point.  Drained, every stage's table
equals its batch twin.
"""
