"""Structured Streaming over the order feed: sources, decoding, scoring, sinks."""
