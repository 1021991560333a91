"""Sinks for published models, annotated exports and incrementally merged tables."""
