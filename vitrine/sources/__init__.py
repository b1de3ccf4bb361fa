"""Feeds, topics, decoders and table storage."""
